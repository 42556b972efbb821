SELECT station, count(*) AS n, count(DISTINCT subscriber) AS subscribers,
       min(folder_day) AS first_folder, max(folder_day) AS last_folder
FROM checked_signal_lines WHERE fault = 'unknown_station' GROUP BY station
