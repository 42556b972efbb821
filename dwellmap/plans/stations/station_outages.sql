WITH gaps AS (
    SELECT station, lag(ts) OVER w AS silent_from, ts AS silent_to,
           date_diff('second', lag(ts) OVER w, ts) AS gap_seconds
    FROM (SELECT DISTINCT station, ts FROM signals WHERE day BETWEEN '2014-10-20' AND '2014-11-16')
    WINDOW w AS (PARTITION BY station ORDER BY ts)
)
SELECT *, avg(gap_seconds) OVER w AS mean_gap_seconds
FROM gaps WINDOW w AS (PARTITION BY station)
QUALIFY gap_seconds >= 21600
    AND gap_seconds * count(gap_seconds) OVER w >= 10 * sum(gap_seconds) OVER w
