WITH nights AS (
    SELECT subscriber, x, y, count(DISTINCT (folder_day, slot)) AS n
    FROM checked_signal_lines
    WHERE fault IS NULL AND length(subscriber) = 11
      AND (slot BETWEEN 0 AND 13 OR slot BETWEEN 42 AND 47)
    GROUP BY ALL
)
SELECT subscriber, x, y,
       n + CASE WHEN abs(x::BIGINT - lead(x) OVER w) <= 1 AND abs(y::BIGINT - lead(y) OVER w) <= 1
                THEN lead(n) OVER w ELSE 0 END AS times
FROM nights
WINDOW w AS (PARTITION BY subscriber ORDER BY n DESC, x, y)
QUALIFY row_number() OVER w = 1
