WITH seen AS (
    SELECT subscriber, ts AS seen_ts, x, y FROM located
    QUALIFY row_number() OVER (PARTITION BY subscriber, ts ORDER BY x, y) = 1
),
placed AS (
    SELECT t.*, x, y, date_diff('second', seen_ts, ts) <= 7200 AS fresh
    FROM traffic_rows AS t ASOF LEFT JOIN seen ON t.subscriber = seen.subscriber AND ts >= seen_ts
)
SELECT CASE WHEN fresh THEN x END AS x, CASE WHEN fresh THEN y END AS y, label_id,
       count(*) AS sessions, count(DISTINCT subscriber) AS subscribers, sum(flows)::BIGINT AS flows
FROM placed GROUP BY 1, 2, 3
