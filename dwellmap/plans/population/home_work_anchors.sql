WITH counts AS (
    SELECT subscriber, at_night, x, y, count(*) AS n FROM presences WHERE at_night OR at_work GROUP BY ALL
),
anchors AS (
    SELECT subscriber, at_night, x, y,
           n + CASE WHEN abs(x::BIGINT - lead(x) OVER w) <= 1 AND abs(y::BIGINT - lead(y) OVER w) <= 1
                    THEN lead(n) OVER w ELSE 0 END AS times
    FROM counts WINDOW w AS (PARTITION BY subscriber, at_night ORDER BY n DESC, x, y)
    QUALIFY row_number() OVER w = 1
)
SELECT subscriber, h.x AS home_x, h.y AS home_y, h.times AS home_times,
       w.x AS work_x, w.y AS work_y, w.times AS work_times,
       sqrt((h.x::BIGINT - w.x) ** 2 + (h.y::BIGINT - w.y) ** 2) AS distance_cells
FROM (FROM anchors WHERE at_night) AS h FULL JOIN (FROM anchors WHERE NOT at_night) AS w USING (subscriber)
