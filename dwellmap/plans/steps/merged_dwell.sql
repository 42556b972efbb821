SELECT subscriber, x, y, times FROM dwell_totals
