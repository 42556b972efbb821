WITH old_grid AS (
    SELECT station, arg_min(x, line_no) AS x, arg_min(y, line_no) AS y FROM grid_entries GROUP BY station
), new_grid AS (
    SELECT * FROM grid
    UNION ALL
    SELECT missing.station, x, y
    FROM (SELECT * FROM positions ANTI JOIN grid USING (station)) AS missing
    JOIN (SELECT * FROM positions JOIN grid USING (station)) AS known USING (lon, lat)
    QUALIFY row_number() OVER (PARTITION BY missing.station ORDER BY x, y) = 1
),
earlier AS (SELECT subscriber, day, slot, x, y FROM signals JOIN old_grid USING (station)),
later AS (SELECT subscriber, day, slot, x, y FROM signals JOIN new_grid USING (station))
SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
