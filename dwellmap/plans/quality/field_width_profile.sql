SELECT feed, folder_day, len(f)::INTEGER AS width,
       coalesce(len(string_split(nullif(line, ''), separator)), 0)::INTEGER AS raw_width,
       count(*) AS n, max(coalesce(length(line), 0))::INTEGER AS longest
FROM (
    SELECT 'signal_lines' AS feed, '|' AS separator, folder_day, line, f FROM signal_fields
    UNION ALL SELECT 'periodic_lines', '|', folder_day, line, f FROM periodic_fields
    UNION ALL SELECT feed, chr(9), folder_day, line, f FROM tab_fields
              WHERE feed IN ('usage_lines', 'traffic_lines')
)
GROUP BY ALL
