WITH newcomers AS (
    SELECT subscriber, label_id, date_trunc('week', day)::DATE AS week,
           date_trunc('week', min(day) OVER (PARTITION BY subscriber, label_id))::DATE AS cohort_week
    FROM daily_usage_rows
    ANTI JOIN (FROM usage_rows WHERE feed = 'usage_history_lines') USING (subscriber, label_id)
    WHERE proper_id
),
returns AS (
    SELECT label_id, cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
           count(DISTINCT subscriber) AS users
    FROM newcomers GROUP BY ALL
)
SELECT *, first(users) OVER w AS cohort_size, users / first(users) OVER w AS retention
FROM returns WINDOW w AS (PARTITION BY label_id, cohort_week ORDER BY weeks_later)
