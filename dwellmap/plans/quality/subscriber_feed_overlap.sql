WITH users AS (SELECT subscriber FROM daily_usage_rows WHERE proper_id)
SELECT region, in_signals, in_periodic, in_usage, count(*) AS subscribers
FROM (
    SELECT coalesce(range_region, '未知') AS region,
           subscriber IN (SELECT subscriber FROM signals) AS in_signals,
           subscriber IN (SELECT subscriber FROM updates) AS in_periodic,
           subscriber IN (SELECT subscriber FROM users) AS in_usage
    FROM (SELECT subscriber FROM timed_lines UNION SELECT subscriber FROM users)
    LEFT JOIN number_ranges ON prefix = subscriber[:7]
)
GROUP BY ALL
