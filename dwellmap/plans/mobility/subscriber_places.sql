WITH RECURSIVE regular AS (
    SELECT subscriber, x, y, count(*) AS n FROM presences GROUP BY ALL HAVING count(DISTINCT day) >= 3
),
linked AS (
    SELECT *, x AS root_x, y AS root_y FROM regular
    UNION
    SELECT r.*, root_x, root_y
    FROM linked AS l JOIN regular AS r
      ON r.subscriber = l.subscriber AND abs(r.x::BIGINT - l.x) <= 1 AND abs(r.y::BIGINT - l.y) <= 1
),
members AS (
    SELECT * FROM linked
    QUALIFY row_number() OVER (PARTITION BY subscriber, x, y ORDER BY root_x, root_y) = 1
),
places AS (
    SELECT subscriber, first(x ORDER BY n DESC, x, y) AS x, first(y ORDER BY n DESC, x, y) AS y,
           count(*) AS cells, sum(n)::BIGINT AS presences
    FROM members GROUP BY subscriber, root_x, root_y
)
SELECT subscriber,
       row_number() OVER (PARTITION BY subscriber ORDER BY presences DESC, x, y)::INTEGER AS rank,
       x, y, cells, presences
FROM places
