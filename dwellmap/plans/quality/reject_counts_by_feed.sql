SELECT feed, coalesce(fault, 'ok') AS reason, count(*) AS n
FROM (
    SELECT 'signal_lines' AS feed, fault FROM checked_signal_lines
    UNION ALL
    SELECT 'periodic_lines',
           CASE WHEN len(f) <> 5 THEN 'bad_field_count' WHEN length(f[3]) <> 11 THEN 'bad_id_length' END
    FROM periodic_fields
    UNION ALL SELECT feed, fault FROM checked_presence
    UNION ALL SELECT feed, fault FROM checked_dwell
    UNION ALL SELECT feed, fault FROM checked_usage
    UNION ALL SELECT feed, fault FROM checked_traffic
)
GROUP BY ALL
