WITH steps AS (
    SELECT subscriber, station AS from_station, lead(station) OVER w AS to_station,
           date_diff('second', ts, lead(ts) OVER w) AS seconds,
           lead(station, 2) OVER w = station
               AND date_diff('second', ts, lead(ts, 2) OVER w) <= 120 AS bounced
    FROM (SELECT DISTINCT subscriber, ts, station FROM signals)
    WINDOW w AS (PARTITION BY subscriber ORDER BY ts, station)
)
SELECT from_station, to_station, count(*) AS handovers, count(*) FILTER (bounced) AS bounces,
       count(DISTINCT subscriber) AS subscribers
FROM steps WHERE from_station <> to_station AND seconds <= 1800 GROUP BY ALL
