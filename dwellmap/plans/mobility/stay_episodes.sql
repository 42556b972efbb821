SELECT subscriber, start_ts, end_ts, x, y, points FROM stays
