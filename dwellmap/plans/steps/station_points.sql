SELECT to_json({'name': f[3] || '-' || f[4], 'geoCoord': [f[6], f[7]]})::VARCHAR AS point
FROM tab_fields WHERE feed = 'station_geo_lines' AND len(f) = 9
