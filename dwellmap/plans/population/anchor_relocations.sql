WITH former AS (
    SELECT * FROM dwell_totals
    QUALIFY row_number() OVER (PARTITION BY subscriber ORDER BY times DESC, x, y) = 1
)
SELECT subscriber, o.x AS old_x, o.y AS old_y, o.times AS old_times,
       n.x AS new_x, n.y AS new_y, n.times AS new_times
FROM former AS o JOIN homes AS n USING (subscriber)
WHERE o.times >= 5 AND n.times >= 5 AND (abs(o.x::BIGINT - n.x) > 1 OR abs(o.y::BIGINT - n.y) > 1)
