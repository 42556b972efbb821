WITH classed AS (
    SELECT coalesce(collector, '') AS collector,
           CASE WHEN landed_at IS NULL THEN 'unknown'
                WHEN landed_at < ts THEN 'negative'
                WHEN landed_at <= ts + INTERVAL 10 MINUTE THEN '10 minutes'
                WHEN landed_at <= ts + INTERVAL 2 HOUR THEN '2 hours'
                WHEN landed_at <= ts + INTERVAL 1 DAY THEN '1 day'
                WHEN landed_at <= ts + INTERVAL 3 DAY THEN '3 days'
                ELSE 'longer' END AS delay
    FROM signals
)
SELECT collector, delay, count(*) AS signals, count(*) / sum(count(*)) OVER (PARTITION BY collector) AS share
FROM classed GROUP BY collector, delay
