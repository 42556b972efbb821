WITH uses AS (
    SELECT subscriber, label_id, flows, floor(x / 8)::INTEGER AS zx, floor(y / 8)::INTEGER AS zy
    FROM daily_usage_rows JOIN homes USING (subscriber)
),
sized AS (
    SELECT *, count(DISTINCT subscriber) OVER (PARTITION BY zx, zy) AS members,
           count(DISTINCT subscriber) OVER (PARTITION BY label_id)
               / count(DISTINCT subscriber) OVER () AS city_share
    FROM uses
)
SELECT zx, zy, label_id, count(DISTINCT subscriber) AS users, sum(flows)::BIGINT AS flows,
       users / members AS penetration, users / members / city_share AS lift
FROM sized GROUP BY zx, zy, label_id, members, city_share
