-- The feeds' layouts in DuckDB SQL: the common table expressions that every .sql file may use.
-- Lists are 1-based here, so f[1] is a line's first field.
signal_fields AS (
    SELECT *, coalesce(string_split(nullif(rtrim(line, '|'), ''), '|'), []) AS f FROM signal_lines
),
periodic_fields AS (
    SELECT *, coalesce(string_split(nullif(rtrim(line, '|'), ''), '|'), []) AS f FROM periodic_lines
),
tab_fields AS (
    SELECT *, coalesce(string_split(nullif(rtrim(line, chr(9)), ''), chr(9)), []) AS f
    FROM (
        SELECT 'presence_lines' AS feed, folder_day, line FROM presence_lines
        UNION ALL BY NAME SELECT 'dwell_lines' AS feed, folder_day, line FROM dwell_lines
        UNION ALL BY NAME SELECT 'usage_lines' AS feed, folder_day, line FROM usage_lines
        UNION ALL BY NAME SELECT 'usage_history_lines' AS feed, line FROM usage_history_lines
        UNION ALL BY NAME SELECT 'traffic_lines' AS feed, folder_day, line FROM traffic_lines
        UNION ALL BY NAME SELECT 'grid_lines' AS feed, line_no, line FROM grid_lines
        UNION ALL BY NAME SELECT 'prefix_lines' AS feed, line_no, line FROM prefix_lines
        UNION ALL BY NAME SELECT 'station_geo_lines' AS feed, line_no, line FROM station_geo_lines
        UNION ALL BY NAME SELECT 'station_wide_lines' AS feed, line_no, line FROM station_wide_lines
    )
),

-- Dictionaries
grid_entries AS (
    SELECT line_no, f[1] AS station, f[2] AS cell,
           try_cast(split_part(f[2], '_', 1) AS INTEGER) AS x,
           try_cast(split_part(f[2], '_', 2) AS INTEGER) AS y
    FROM tab_fields
    WHERE feed = 'grid_lines' AND regexp_full_match(f[1], '[^_]+_[^_]+')
      AND regexp_full_match(f[2], '[+-]?[0-9]+_[+-]?[0-9]+') AND x IS NOT NULL AND y IS NOT NULL
),
grid AS (
    SELECT station, arg_max(x, line_no) AS x, arg_max(y, line_no) AS y
    FROM grid_entries GROUP BY station
),
prefix_entries AS (
    SELECT line_no, f[4] AS prefix, f[2] AS region
    FROM tab_fields WHERE feed = 'prefix_lines' AND len(f) >= 4
),
number_ranges AS (
    SELECT prefix, arg_max(region, line_no) AS range_region
    FROM prefix_entries WHERE length(prefix) = 7 GROUP BY prefix
),
positions AS (
    SELECT f[3] || '_' || f[4] AS station,
           arg_max(try_cast(f[6] AS DOUBLE), line_no) AS lon,
           arg_max(try_cast(f[7] AS DOUBLE), line_no) AS lat
    FROM tab_fields
    WHERE feed = 'station_geo_lines' AND len(f) = 9
      AND regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?') AND abs(try_cast(f[6] AS DOUBLE)) <= 180
      AND regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?') AND abs(try_cast(f[7] AS DOUBLE)) <= 90
    GROUP BY 1
),

-- The event log as the grid job reads it
checked_signal_lines AS (
    SELECT folder_day, collector, landed_at, line, station, x, y,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+')
                THEN try_cast(f[3] AS BIGINT)::VARCHAR END AS subscriber,
           CASE WHEN regexp_full_match(clock[1], '[+-]?[0-9]+')
                 AND regexp_full_match(clock[2], '[+-]?[0-9]+')
                THEN ((2 * try_cast(clock[1] AS INTEGER)::BIGINT + trunc(try_cast(clock[2] AS INTEGER) / 30)
                       + 5 * 2 ** 31) % 2 ** 32 - 2 ** 31)::INTEGER END AS slot,
           CASE WHEN len(f) <> 9 THEN 'bad_field_count'
                WHEN length(f[3]) <> 11 THEN 'bad_id_length'
                WHEN subscriber IS NULL THEN 'bad_id_format'
                WHEN x IS NULL THEN 'unknown_station'
                WHEN slot IS NULL THEN 'bad_time' END AS fault
    FROM (
        SELECT *, f[4] || '_' || f[5] AS station,
               string_split(string_split(f[2], ' ')[2], ':') AS clock
        FROM signal_fields
    ) LEFT JOIN grid USING (station)
),

-- Both signalling logs by event time
timed_lines AS (
    SELECT * EXCLUDE (f), f[3] AS subscriber, f[4] AS lac, f[5] AS ci, f[4] || '_' || f[5] AS station,
           try_strptime(f[2][2:], '%Y-%m-%d %H:%M:%S') AS ts,
           ts::DATE AS day, (hour(ts) * 2 + minute(ts) // 30)::INTEGER AS slot
    FROM (
        SELECT true AS is_signal, * FROM signal_fields WHERE len(f) = 9
        UNION ALL BY NAME SELECT false AS is_signal, * FROM periodic_fields WHERE len(f) = 5
    )
    WHERE regexp_full_match(f[3], '[1-9][0-9]{10}') AND year(ts) >= 1
      AND regexp_full_match(f[2], '[A-Za-z]\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
),
signals AS (SELECT * FROM timed_lines WHERE is_signal),
updates AS (SELECT * FROM timed_lines WHERE NOT is_signal),
located AS (SELECT * FROM signals JOIN grid USING (station)),
presences AS (
    SELECT DISTINCT subscriber, day, slot, x, y,
           slot <= 13 OR slot >= 42 AS at_night,
           slot BETWEEN 18 AND 35 AND isodow(day) <= 5 AS at_work
    FROM located
),

-- The tab-separated feeds; n holds each field as a 64-bit integer, or null
numbered_fields AS (
    SELECT *, [CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN try_cast(v AS BIGINT) END
               FOR v IN f] AS n
    FROM (
        SELECT feed, folder_day,
               CASE WHEN feed = 'dwell_lines' AND len(f) = 2 AND len(string_split(f[1], '_')) = 3
                    THEN string_split(f[1], '_') || [f[2]] ELSE f END AS f
        FROM tab_fields WHERE line_no IS NULL
    )
),
checked_presence AS (
    SELECT feed, folder_day, f[1] AS subscriber, try_cast(n[2] AS INTEGER) AS x,
           try_cast(n[3] AS INTEGER) AS y, try_cast(n[4] AS INTEGER) AS slot,
           CASE WHEN len(f) <> 4 THEN 'bad_field_count'
                WHEN length(f[1]) <> 11 THEN 'bad_id_length'
                WHEN x IS NULL OR y IS NULL OR slot IS NULL THEN 'bad_number' END AS fault
    FROM numbered_fields WHERE feed = 'presence_lines'
),
checked_dwell AS (
    SELECT feed, folder_day, f[1] AS subscriber, try_cast(n[2] AS INTEGER) AS x,
           try_cast(n[3] AS INTEGER) AS y, n[4] AS times,
           CASE WHEN len(f) <> 4 THEN 'bad_field_count'
                WHEN x IS NULL OR y IS NULL OR times IS NULL THEN 'bad_number' END AS fault
    FROM numbered_fields WHERE feed = 'dwell_lines'
),
checked_usage AS (
    SELECT feed, folder_day, f[1] AS subscriber, f[3] AS label_id, n[4] AS times, n[5] AS flows,
           CASE WHEN regexp_full_match(f[2], '[0-9]{8}') AND f[2] >= '0001'
                THEN try_strptime(f[2], '%Y%m%d')::DATE END AS day,
           coalesce(array_to_string(f[6:], chr(9)), '') AS attrs,
           CASE WHEN len(f) < 5 THEN 'bad_field_count'
                WHEN times IS NULL OR flows IS NULL THEN 'bad_number'
                WHEN day IS NULL THEN 'bad_date' END AS fault
    FROM numbered_fields WHERE feed IN ('usage_lines', 'usage_history_lines')
),
checked_traffic AS (
    SELECT feed, f, n[7] AS times, n[8] AS flows,
           CASE WHEN len(f) <> 10 THEN 'bad_field_count'
                WHEN times IS NULL OR flows IS NULL THEN 'bad_number' END AS fault
    FROM numbered_fields WHERE feed = 'traffic_lines'
),
night_presence_rows AS (
    SELECT * FROM checked_presence
    WHERE fault IS NULL AND (slot BETWEEN 0 AND 13 OR slot BETWEEN 42 AND 47)
),
dwell_totals AS (
    SELECT subscriber, x, y, sum(times)::BIGINT AS times
    FROM checked_dwell WHERE fault IS NULL GROUP BY ALL
),
usage_rows AS (
    SELECT checked_usage.*, coalesce(range_region, '未知') AS region,
           regexp_full_match(subscriber, '[1-9][0-9]{10}') AS proper_id
    FROM checked_usage LEFT JOIN number_ranges ON prefix = subscriber[:7] WHERE fault IS NULL
),
daily_usage_rows AS (SELECT * FROM usage_rows WHERE feed = 'usage_lines'),
traffic_rows AS (
    SELECT f[1] AS subscriber, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS ts, f[4] AS label_id, flows
    FROM checked_traffic
    WHERE fault IS NULL AND regexp_full_match(f[1], '[1-9][0-9]{10}') AND year(ts) >= 1
      AND regexp_full_match(f[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
),

-- Terms that several reports share
homes AS (
    SELECT subscriber, x, y, count(*) AS times FROM presences WHERE at_night GROUP BY subscriber, x, y
    QUALIFY row_number() OVER (PARTITION BY subscriber ORDER BY count(*) DESC, x, y) = 1
),
workplaces AS (
    SELECT subscriber, x, y FROM presences WHERE at_work GROUP BY subscriber, x, y
    QUALIFY row_number() OVER (PARTITION BY subscriber ORDER BY count(*) DESC, x, y) = 1
),
cell_steps AS (
    SELECT *, lag(x) OVER w AS last_x, lag(y) OVER w AS last_y,
           date_diff('second', lag(ts) OVER w, ts) AS seconds
    FROM (SELECT DISTINCT subscriber, ts, x, y FROM located)
    WINDOW w AS (PARTITION BY subscriber ORDER BY ts, x, y)
),
stays AS (
    SELECT subscriber, min(ts) AS start_ts, max(ts) AS end_ts, x, y, count(*) AS points
    FROM (
        SELECT *, sum(CASE WHEN x = last_x AND y = last_y AND seconds <= 14400 THEN 0 ELSE 1 END)
                      OVER (PARTITION BY subscriber ORDER BY ts, x, y) AS run
        FROM cell_steps
    )
    GROUP BY subscriber, run, x, y HAVING date_diff('second', min(ts), max(ts)) >= 1800
),
lost AS (SELECT DISTINCT subscriber, ts, station FROM signals ANTI JOIN grid USING (station)),
ballots AS (
    SELECT lost.subscriber, lost.station, x, y
    FROM lost JOIN located AS near
      ON near.subscriber = lost.subscriber AND abs(date_diff('second', lost.ts, near.ts)) <= 600
    QUALIFY row_number() OVER (
        PARTITION BY lost.subscriber, lost.ts, lost.station
        ORDER BY abs(date_diff('second', lost.ts, near.ts)), near.ts, x, y
    ) = 1
),
station_votes AS (SELECT station, x, y, count(DISTINCT subscriber) AS votes FROM ballots GROUP BY ALL),
visits AS (SELECT DISTINCT subscriber, station, date_trunc('minute', ts) AS minute FROM signals),
companions AS (
    SELECT a.subscriber AS subscriber_a, b.subscriber AS subscriber_b, count(*) AS meetings,
           count(DISTINCT minute::DATE)::INTEGER AS days, count(DISTINCT station)::INTEGER AS stations
    FROM visits a JOIN visits b USING (station, minute)
    WHERE a.subscriber < b.subscriber GROUP BY 1, 2 HAVING days >= 3 AND stations >= 3
)
