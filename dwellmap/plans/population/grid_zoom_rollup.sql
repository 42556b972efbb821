SELECT day, tile_size, floor(x / tile_size)::INTEGER AS tile_x, floor(y / tile_size)::INTEGER AS tile_y,
       count(*) AS presences, count(DISTINCT subscriber) AS subscribers
FROM (SELECT *, unnest([1, 2, 4, 8, 16]) AS tile_size FROM presences) GROUP BY ALL
