SELECT DISTINCT subscriber, region FROM usage_rows
