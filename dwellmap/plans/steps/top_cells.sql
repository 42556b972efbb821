SELECT subscriber,
       row_number() OVER (PARTITION BY subscriber ORDER BY times DESC, x, y)::INTEGER AS rank,
       x, y, times, times / sum(times) OVER (PARTITION BY subscriber) AS share
FROM dwell_totals WHERE times > 0 QUALIFY rank <= 2
