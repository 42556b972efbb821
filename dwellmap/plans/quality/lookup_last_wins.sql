SELECT dictionary, lookup_key, arg_max(value, line_no) AS lookup_value,
       count(*) AS entries, count(DISTINCT value) AS distinct_values
FROM (
    SELECT 'grid' AS dictionary, station AS lookup_key, cell AS value, line_no FROM grid_entries
    UNION ALL SELECT 'prefix', prefix, region, line_no FROM prefix_entries
)
GROUP BY ALL
