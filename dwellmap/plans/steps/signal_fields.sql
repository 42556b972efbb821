SELECT folder_day, f[1] AS prefix, f[2] AS time_text, f[3] AS subscriber, f[4] AS lac, f[5] AS ci,
       f[6] AS kind, f[7] AS radio, f[8] AS cause, f[9] AS result
FROM signal_fields WHERE len(f) = 9
