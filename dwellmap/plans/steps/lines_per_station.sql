SELECT f[4] AS lac, f[5] AS ci, count(*) AS n FROM signal_fields WHERE len(f) = 9 GROUP BY ALL
