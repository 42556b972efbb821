SELECT folder_day, try_cast(f[3] AS BIGINT)::VARCHAR AS subscriber, f[2] AS time_text,
       f[4] AS lac, f[5] AS ci
FROM signal_fields WHERE len(f) = 9 AND regexp_full_match(f[3], '[-+0-9][0-9]{10}')
