WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY label_id) AS users, count(DISTINCT subscriber) OVER () AS everyone
    FROM (SELECT DISTINCT subscriber, label_id FROM daily_usage_rows WHERE proper_id)
)
SELECT a.label_id AS label_a, b.label_id AS label_b, count(*) AS both_users,
       count(*) / a.users AS confidence, count(*) / a.users / (b.users / a.everyone) AS lift
FROM uses AS a JOIN uses AS b USING (subscriber) WHERE a.label_id <> b.label_id
GROUP BY a.label_id, b.label_id, a.users, b.users, a.everyone
HAVING count(*) >= 2 AND 100 * count(*) >= a.everyone
