SELECT concat(subscriber, chr(9), ts, chr(9), station, chr(9), x, chr(9), y) AS line
FROM signals LEFT JOIN grid USING (station)
