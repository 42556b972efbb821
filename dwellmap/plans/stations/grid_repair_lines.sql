WITH proposals AS (
    SELECT missing.station, x, y, 'mast' AS basis
    FROM (FROM positions ANTI JOIN grid USING (station)) AS missing
    JOIN (FROM positions JOIN grid USING (station)) USING (lon, lat)
    UNION ALL
    SELECT station, x, y, 'votes' FROM station_votes
    QUALIFY votes >= 2 AND votes > sum(votes) OVER (PARTITION BY station) / 2
)
SELECT *, concat(station, chr(9), x, '_', y) AS line
FROM proposals WHERE regexp_full_match(station, '[^_]+_[^_]+')
QUALIFY row_number() OVER (PARTITION BY station ORDER BY basis, x, y) = 1
