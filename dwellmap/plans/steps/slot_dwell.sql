SELECT subscriber, x, y, count(*) AS times FROM night_presence_rows GROUP BY ALL
