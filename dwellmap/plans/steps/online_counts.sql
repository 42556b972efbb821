SELECT f[3] AS subscriber, count(*) AS n
FROM periodic_fields WHERE len(f) = 5 AND length(f[3]) = 11 GROUP BY ALL
