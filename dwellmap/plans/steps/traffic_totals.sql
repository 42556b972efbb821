SELECT f[1] AS c0, f[2] AS c1, f[3] AS c2, f[4] AS c3, f[5] AS c4, f[6] AS c5,
       sum(times) OVER same_key::BIGINT AS c6, sum(flows) OVER same_key::BIGINT AS c7,
       f[9] AS c8, f[10] AS c9
FROM checked_traffic WHERE fault IS NULL
WINDOW same_key AS (PARTITION BY f[1], f[4])
QUALIFY row_number() OVER (same_key ORDER BY [f[2], f[3], f[5], f[6], f[9], f[10]] DESC) = 1
