WITH base AS (
    SELECT subscriber, (DATE '2014-11-17' - max(day))::INTEGER AS days_since,
           sum(times)::BIGINT AS times, sum(flows)::BIGINT AS flows
    FROM usage_rows WHERE proper_id GROUP BY subscriber
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY times) - 1) // count(*) OVER ())::INTEGER AS times_score,
       (1 + 5 * (rank() OVER (ORDER BY flows) - 1) // count(*) OVER ())::INTEGER AS flows_score
FROM base
