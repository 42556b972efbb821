SELECT DISTINCT folder_day, subscriber, x, y, slot FROM checked_signal_lines WHERE fault IS NULL
