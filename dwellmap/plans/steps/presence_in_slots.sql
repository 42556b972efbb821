SELECT folder_day, subscriber, x, y, slot FROM night_presence_rows
