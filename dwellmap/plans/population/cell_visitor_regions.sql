WITH counts AS (
    SELECT x, y, coalesce(range_region, '未知') AS region, count(DISTINCT subscriber) AS subscribers
    FROM located LEFT JOIN number_ranges ON prefix = subscriber[:7] GROUP BY ALL
)
SELECT x, y, row_number() OVER (PARTITION BY x, y ORDER BY subscribers DESC, region)::INTEGER AS rank,
       region, subscribers, subscribers / sum(subscribers) OVER (PARTITION BY x, y) AS share
FROM counts QUALIFY rank <= 5
