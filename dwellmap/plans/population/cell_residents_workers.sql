SELECT x, y,
       (SELECT count(*) FROM homes AS p WHERE p.x = c.x AND p.y = c.y) AS residents,
       (SELECT count(*) FROM workplaces AS p WHERE p.x = c.x AND p.y = c.y) AS workers,
       (SELECT count(*) FROM homes AS p
        WHERE abs(p.x::BIGINT - c.x) <= 1 AND abs(p.y::BIGINT - c.y) <= 1) AS residents_near,
       (SELECT count(*) FROM workplaces AS p
        WHERE abs(p.x::BIGINT - c.x) <= 1 AND abs(p.y::BIGINT - c.y) <= 1) AS workers_near
FROM (SELECT DISTINCT x, y FROM grid) AS c
