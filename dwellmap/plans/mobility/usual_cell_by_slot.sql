WITH kinds AS (SELECT *, isodow(day) >= 6 AS weekend FROM presences),
there AS (SELECT subscriber, weekend, slot, x, y, count(*)::INTEGER AS days_there FROM kinds GROUP BY ALL),
seen AS (SELECT subscriber, weekend, slot, count(DISTINCT day)::INTEGER AS days_seen FROM kinds GROUP BY ALL)
SELECT * FROM there JOIN seen USING (subscriber, weekend, slot)
QUALIFY row_number() OVER (PARTITION BY subscriber, weekend, slot ORDER BY days_there DESC, x, y) = 1
