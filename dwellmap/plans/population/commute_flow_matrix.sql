WITH commutes AS (
    SELECT floor(h.x / 8)::INTEGER AS home_zx, floor(h.y / 8)::INTEGER AS home_zy,
           floor(w.x / 8)::INTEGER AS work_zx, floor(w.y / 8)::INTEGER AS work_zy,
           sqrt((h.x::BIGINT - w.x) ** 2 + (h.y::BIGINT - w.y) ** 2) AS distance
    FROM homes AS h JOIN workplaces AS w USING (subscriber)
)
SELECT home_zx, home_zy, work_zx, work_zy, count(*) AS commuters,
       count(*) / sum(count(*)) OVER (PARTITION BY home_zx, home_zy) AS share,
       avg(distance) AS mean_distance
FROM commutes GROUP BY home_zx, home_zy, work_zx, work_zy
