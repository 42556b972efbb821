WITH counts AS (
    SELECT day, slot, x, y, count(*) AS subscribers
    FROM presences WHERE day BETWEEN '2014-10-20' AND '2014-11-16' GROUP BY ALL
)
SELECT *, (sum(subscribers) OVER (PARTITION BY slot, x, y) - subscribers) / 27 AS baseline
FROM counts QUALIFY subscribers >= 5 AND subscribers >= 4 * baseline
