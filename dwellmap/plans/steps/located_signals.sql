SELECT subscriber, ts, station, x, y FROM located
