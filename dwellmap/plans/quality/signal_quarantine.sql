SELECT folder_day, collector, line, fault AS reject_reason
FROM checked_signal_lines WHERE fault IS NOT NULL
