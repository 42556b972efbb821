SELECT ['region_label', 'region', 'label', 'total'][grouping(region, label_id) + 1] AS level,
       region, label_id, count(DISTINCT subscriber) AS subscribers,
       sum(times)::BIGINT AS times, sum(flows)::BIGINT AS flows
FROM usage_rows GROUP BY CUBE (region, label_id) HAVING count(*) > 0
