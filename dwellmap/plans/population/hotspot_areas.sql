WITH RECURSIVE audiences AS (SELECT x, y, count(DISTINCT subscriber) AS n FROM located GROUP BY ALL),
busy AS (SELECT x, y FROM audiences QUALIFY n * count(*) OVER () >= sum(n) OVER ()),
linked AS (
    SELECT x, y, x AS area_x, y AS area_y FROM busy
    UNION
    SELECT busy.x, busy.y, area_x, area_y
    FROM linked JOIN busy ON abs(busy.x::BIGINT - linked.x) <= 1 AND abs(busy.y::BIGINT - linked.y) <= 1
),
members AS (
    SELECT * FROM linked QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY area_x, area_y) = 1
),
areas AS (
    SELECT area_x, area_y, count(DISTINCT (x, y)) AS area_cells,
           count(DISTINCT subscriber) AS area_subscribers
    FROM members JOIN located USING (x, y) GROUP BY ALL
)
SELECT * FROM members JOIN areas USING (area_x, area_y)
