WITH seen AS (
    SELECT subscriber, max(day) AS last_seen
    FROM (
        SELECT subscriber, day FROM usage_rows
        UNION ALL SELECT subscriber, folder_day FROM checked_dwell WHERE fault IS NULL
        UNION ALL SELECT subscriber, folder_day FROM checked_presence WHERE fault IS DISTINCT FROM 'bad_field_count'
        UNION ALL SELECT subscriber, folder_day FROM timed_lines
    )
    GROUP BY subscriber
)
SELECT subscriber, last_seen, coalesce(cells, 0) AS dwell_rows, coalesce(labels, 0) AS usage_rows
FROM (SELECT subscriber, count(*) AS cells FROM dwell_totals GROUP BY 1)
FULL JOIN (SELECT subscriber, count(DISTINCT label_id) AS labels FROM usage_rows GROUP BY 1) USING (subscriber)
JOIN seen USING (subscriber)
WHERE DATE '2014-11-17' - last_seen > 30
