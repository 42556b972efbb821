SELECT subscriber, x, y,
       times + CASE WHEN abs(x::BIGINT - lead(x) OVER w) <= 1 AND abs(y::BIGINT - lead(y) OVER w) <= 1
                    THEN lead(times) OVER w ELSE 0 END AS times
FROM dwell_totals AS d WHERE d.times > 0
WINDOW w AS (PARTITION BY subscriber ORDER BY d.times DESC, x, y)
QUALIFY row_number() OVER w = 1
