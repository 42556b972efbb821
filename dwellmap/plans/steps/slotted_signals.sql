SELECT folder_day, split_part(line, '|', 3) AS subscriber, split_part(line, '|', 2) AS time_text, slot
FROM checked_signal_lines WHERE fault IS DISTINCT FROM 'bad_field_count'
