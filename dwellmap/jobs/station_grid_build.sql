WITH distances AS (
    SELECT f[3] || '_' || f[4] AS station,
           floor((arg_max(f[6], line_no)::DECIMAL(28, 24) - 139.27) * 10000)::BIGINT AS east,
           floor((arg_max(f[7], line_no)::DECIMAL(28, 24) - 25.25) * 10000)::BIGINT AS north
    FROM tab_fields
    WHERE feed = 'station_geo_lines' AND len(f) = 9 AND regexp_full_match(station, '[^_]+_[^_]+')
      AND regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?') AND abs(try_cast(f[6] AS DECIMAL(28, 24))) <= 180
      AND regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?') AND abs(try_cast(f[7] AS DECIMAL(28, 24))) <= 90
    GROUP BY 1
), built AS (
    SELECT station, floor(east / 53)::INTEGER AS x, floor(north / 45)::INTEGER AS y FROM distances
)
SELECT station, coalesce(built.x, grid.x) AS x, coalesce(built.y, grid.y) AS y, grid.x AS old_x, grid.y AS old_y,
       CASE WHEN grid.x IS NULL THEN 'added' WHEN built.x IS NULL THEN 'carried'
            WHEN (built.x, built.y) <> (grid.x, grid.y) THEN 'moved' ELSE 'same' END AS change
FROM built FULL JOIN grid USING (station)
