SELECT subscriber, ts AS from_ts, station AS from_station,
       lead(ts) OVER w AS to_ts, lead(station) OVER w AS to_station,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(lead(lat) OVER w - lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(lead(lat) OVER w))
             * sin(radians(lead(lon) OVER w - lon) / 2) ** 2
       ))) AS km
FROM (SELECT DISTINCT subscriber, ts, station, lon, lat FROM signals JOIN positions USING (station))
WINDOW w AS (PARTITION BY subscriber ORDER BY ts, station)
QUALIFY km > 5 AND km > 300 * date_diff('second', from_ts, to_ts) / 3600
