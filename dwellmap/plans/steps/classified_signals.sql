SELECT folder_day, line, fault AS reject_reason FROM checked_signal_lines
