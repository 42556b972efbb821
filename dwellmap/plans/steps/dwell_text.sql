SELECT concat_ws(chr(9), subscriber, x, y, times) AS line FROM dwell_totals
