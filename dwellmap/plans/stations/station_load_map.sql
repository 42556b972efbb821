WITH heard AS (SELECT DISTINCT station, subscriber, ts, slot FROM signals),
peaks AS (
    SELECT station, slot AS peak_slot FROM heard GROUP BY station, slot
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, slot) = 1
)
SELECT station, lon, lat, count(ts) AS signals, count(DISTINCT subscriber) AS subscribers, peak_slot
FROM positions LEFT JOIN heard USING (station) LEFT JOIN peaks USING (station)
GROUP BY ALL
