SELECT subscriber, ts, station FROM signals ANTI JOIN grid USING (station)
