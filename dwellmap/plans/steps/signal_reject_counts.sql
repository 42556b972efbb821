SELECT coalesce(fault, 'ok') AS reason, count(*) AS n FROM checked_signal_lines GROUP BY ALL
