SELECT day, slot, x, y, count(*) AS subscribers,
       count(*) FILTER (lives) AS residents,
       count(*) FILTER (lives IS NULL AND works) AS workers,
       count(*) FILTER (lives IS NULL AND works IS NULL) AS visitors
FROM presences
LEFT JOIN (SELECT subscriber, x, y, true AS lives FROM homes) USING (subscriber, x, y)
LEFT JOIN (SELECT subscriber, x, y, true AS works FROM workplaces) USING (subscriber, x, y)
GROUP BY ALL
