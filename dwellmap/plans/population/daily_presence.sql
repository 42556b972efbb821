SELECT subscriber, day, slot, x, y,
       bool_or(is_signal) AS in_signals, bool_or(NOT is_signal) AS in_periodic
FROM timed_lines JOIN grid USING (station) GROUP BY ALL
