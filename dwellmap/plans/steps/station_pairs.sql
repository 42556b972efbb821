SELECT f[9] || ',' || f[8] AS pair FROM tab_fields WHERE feed = 'station_wide_lines' AND len(f) = 23
