WITH windowed AS (
    SELECT subscriber, day + later::INTEGER AS last_day, x, y, count(*) AS n
    FROM presences, range(7) AS steps(later) WHERE at_night GROUP BY ALL
), anchored AS (
    SELECT subscriber, last_day, x, y,
           n + CASE WHEN abs(lead(x) OVER w - x::BIGINT) <= 1 AND abs(lead(y) OVER w - y::BIGINT) <= 1
                    THEN lead(n) OVER w ELSE 0 END AS times
    FROM windowed WINDOW w AS (PARTITION BY subscriber, last_day ORDER BY n DESC, x, y)
    QUALIFY row_number() OVER w = 1
)
SELECT subscriber, min(last_day) AS valid_from, max(last_day) AS valid_to, x, y, max(times) AS peak_times
FROM (
    SELECT *, last_day - (row_number() OVER (PARTITION BY subscriber, x, y ORDER BY last_day))::INTEGER AS run
    FROM anchored
)
GROUP BY subscriber, x, y, run
