SELECT subscriber, count(*) AS presences, count(DISTINCT (x, y)) AS cells,
       avg(x) AS centre_x, avg(y) AS centre_y, sqrt(var_pop(x) + var_pop(y)) AS radius,
       entropy(concat_ws('_', x, y)) AS entropy
FROM presences GROUP BY subscriber
