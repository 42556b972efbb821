SELECT subscriber, max(day) AS day, label_id, sum(times)::BIGINT AS times,
       sum(flows)::BIGINT AS flows, first(attrs ORDER BY day DESC, attrs DESC) AS attrs,
       max(folder_day) AS last_folder
FROM usage_rows GROUP BY subscriber, label_id
