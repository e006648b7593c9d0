SELECT mmsi, ts, t, latitude, longitude FROM located_reports
QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY latitude, longitude) = 1
