SELECT folder_day, subscriber, x, y, times FROM checked_dwell WHERE fault IS NULL
