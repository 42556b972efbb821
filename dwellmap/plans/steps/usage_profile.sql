SELECT subscriber, max(day) AS day, label_id, sum(times)::BIGINT AS times,
       sum(flows)::BIGINT AS flows, (DATE '2014-11-17' - max(day))::INTEGER AS days_since,
       first(attrs ORDER BY day DESC, attrs DESC) AS attrs, region
FROM usage_rows GROUP BY subscriber, label_id, region
