WITH days AS (
    SELECT *, day - row_number() OVER (PARTITION BY subscriber ORDER BY day)::INTEGER AS streak
    FROM (SELECT DISTINCT subscriber, day FROM updates)
),
runs AS (
    SELECT subscriber, count(*) AS n, min(day) AS first_day, max(day) AS final_day
    FROM days GROUP BY subscriber, streak
)
SELECT subscriber, sum(n)::INTEGER AS days_online, max(final_day) AS last_day,
       count(*)::INTEGER AS streaks, max(n)::INTEGER AS longest_streak,
       first(first_day ORDER BY n DESC, first_day) AS longest_start
FROM runs GROUP BY subscriber
