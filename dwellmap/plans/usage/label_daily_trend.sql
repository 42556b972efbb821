WITH period AS (SELECT * FROM daily_usage_rows WHERE day BETWEEN '2014-10-20' AND '2014-11-16'),
calendar AS (
    SELECT label_id, DATE '2014-10-20' + unnest(range(28))::INTEGER AS day
    FROM (SELECT DISTINCT label_id FROM period)
),
daily AS (
    SELECT label_id, day, count(DISTINCT subscriber) AS users, coalesce(sum(flows), 0)::BIGINT AS flows
    FROM calendar LEFT JOIN period USING (label_id, day) GROUP BY ALL
),
weekly AS (
    SELECT *, CASE WHEN count(*) OVER w = 7 THEN sum(flows) OVER w END::BIGINT AS flows_7d
    FROM daily WINDOW w AS (PARTITION BY label_id ORDER BY day ROWS 6 PRECEDING)
)
SELECT *, CASE WHEN lag(flows_7d, 7) OVER w > 0
               THEN flows_7d / lag(flows_7d, 7) OVER w - 1 END AS growth
FROM weekly WINDOW w AS (PARTITION BY label_id ORDER BY day)
