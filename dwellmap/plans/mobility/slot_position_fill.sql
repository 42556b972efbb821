WITH carried AS (
    SELECT subscriber, ts, x, y, age_slots, ts + to_minutes(30 * age_slots) AS later
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS age_slots FROM timed_lines JOIN grid USING (station))
)
SELECT subscriber, later::DATE AS day, (hour(later) * 2 + minute(later) // 30)::INTEGER AS slot,
       x, y, age_slots
FROM carried QUALIFY row_number() OVER (PARTITION BY subscriber, day, slot ORDER BY ts DESC, x, y) = 1
