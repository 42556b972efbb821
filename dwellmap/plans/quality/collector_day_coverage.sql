WITH calendar AS (
    SELECT unnest(generate_series(min(folder_day), max(folder_day), INTERVAL 1 DAY))::DATE AS folder_day
    FROM signal_lines
),
delivered AS (
    SELECT coalesce(collector, '') AS collector, folder_day, count(*) AS n,
           count(DISTINCT line) AS distinct_lines
    FROM signal_lines GROUP BY 1, 2
),
timely AS (
    SELECT coalesce(collector, '') AS collector, folder_day, count(*) AS good,
           count(*) FILTER (day < folder_day) AS late
    FROM signals GROUP BY 1, 2
),
expected AS (
    SELECT collector, unnest((SELECT list(folder_day) FROM calendar)) AS folder_day
    FROM (SELECT DISTINCT collector FROM delivered)
)
SELECT collector, folder_day, coalesce(n, 0) AS n, coalesce(distinct_lines, 0) AS distinct_lines,
       coalesce(good, 0) AS signals, coalesce(late, 0) AS late_signals
FROM expected
LEFT JOIN delivered USING (collector, folder_day)
LEFT JOIN timely USING (collector, folder_day)
