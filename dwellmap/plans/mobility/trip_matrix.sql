WITH legs AS (
    SELECT subscriber, x, y, end_ts, lead(x) OVER w AS to_x, lead(y) OVER w AS to_y,
           date_diff('second', end_ts, lead(start_ts) OVER w) AS seconds
    FROM stays WINDOW w AS (PARTITION BY subscriber ORDER BY start_ts)
)
SELECT floor(x / 8)::INTEGER AS from_zx, floor(y / 8)::INTEGER AS from_zy,
       floor(to_x / 8)::INTEGER AS to_zx, floor(to_y / 8)::INTEGER AS to_zy,
       hour(end_ts)::INTEGER AS depart_hour, count(*) AS trips,
       count(DISTINCT subscriber) AS subscribers, avg(seconds) AS mean_seconds
FROM legs WHERE (abs(x::BIGINT - to_x) > 1 OR abs(y::BIGINT - to_y) > 1) AND seconds <= 21600
GROUP BY ALL
