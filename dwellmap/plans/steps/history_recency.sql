SELECT subscriber, label_id, day, (DATE '2014-11-17' - day)::INTEGER AS days_since
FROM usage_rows WHERE feed = 'usage_history_lines'
