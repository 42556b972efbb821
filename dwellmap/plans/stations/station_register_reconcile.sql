WITH heard AS (SELECT station, count(*) AS n, max(ts) AS last_seen FROM signals GROUP BY station)
SELECT station, x, y, lon IS NOT NULL AS has_position, coalesce(n, 0) AS signals, last_seen,
       CASE WHEN n IS NULL THEN 'idle' WHEN x IS NULL THEN 'unmapped'
            WHEN lon IS NULL THEN 'unregistered' ELSE 'ok' END AS status
FROM grid FULL JOIN positions USING (station) FULL JOIN heard USING (station)
