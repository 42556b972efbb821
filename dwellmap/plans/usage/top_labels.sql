WITH totals AS (
    SELECT subscriber, label_id, sum(times)::BIGINT AS times, sum(flows)::BIGINT AS flows
    FROM usage_rows GROUP BY ALL
)
SELECT subscriber,
       row_number() OVER (own ORDER BY times DESC, flows DESC, label_id)::INTEGER AS rank,
       label_id, times, flows, times / sum(times) OVER own AS share
FROM totals WHERE times > 0 WINDOW own AS (PARTITION BY subscriber) QUALIFY rank <= 3
