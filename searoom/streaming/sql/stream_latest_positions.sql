SELECT mmsi, ts, latitude, longitude, received_at, count(*) OVER (PARTITION BY mmsi) AS n_reports
FROM located_reports
WHERE ts <= received_at
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY ts DESC, received_at DESC, latitude, longitude) = 1
