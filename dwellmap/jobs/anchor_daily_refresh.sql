WITH totals AS (
    SELECT subscriber, x, y, sum(times)::BIGINT AS n,
           max(max(folder_day)) OVER (PARTITION BY subscriber) AS last_folder
    FROM (
        SELECT subscriber, x, y, 1 AS times, folder_day FROM night_presence_rows
        UNION ALL SELECT subscriber, x, y, times, NULL FROM dwell_totals
    )
    GROUP BY subscriber, x, y
)
SELECT subscriber, x, y,
       n + CASE WHEN abs(x::BIGINT - lead(x) OVER w) <= 1 AND abs(y::BIGINT - lead(y) OVER w) <= 1
                THEN lead(n) OVER w ELSE 0 END AS times,
       last_folder
FROM totals WHERE n > 0
WINDOW w AS (PARTITION BY subscriber ORDER BY n DESC, x, y)
QUALIFY row_number() OVER w = 1
