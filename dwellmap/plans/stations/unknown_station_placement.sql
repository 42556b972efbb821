SELECT *, sum(votes) OVER (PARTITION BY station)::BIGINT AS total_votes
FROM station_votes QUALIFY row_number() OVER (PARTITION BY station ORDER BY votes DESC, x, y) = 1
