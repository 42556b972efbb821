WITH totals AS (
    SELECT subscriber, label_id, region, sum(times)::BIGINT AS times,
           (DATE '2014-11-17' - max(day))::INTEGER AS days_since
    FROM usage_rows GROUP BY ALL
),
keen AS (
    SELECT * FROM totals WINDOW w AS (PARTITION BY label_id)
    QUALIFY times::HUGEINT * count(*) OVER w >= sum(times) OVER w
)
SELECT subscriber, keen.label_id, keen.times, keen.days_since,
       first(other.label_id ORDER BY other.times DESC, other.label_id) AS current_label, keen.region
FROM keen JOIN totals AS other USING (subscriber)
WHERE keen.days_since >= 30 AND other.days_since <= 7 GROUP BY ALL
