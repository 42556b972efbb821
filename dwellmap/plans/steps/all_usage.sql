SELECT subscriber, day, label_id, times, flows, attrs FROM usage_rows
