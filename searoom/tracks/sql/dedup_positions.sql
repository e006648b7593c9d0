SELECT mmsi, ts, vessel_name, latitude, longitude, sog FROM moving_reports
QUALIFY row_number() OVER (PARTITION BY mmsi, ts, latitude, longitude ORDER BY vessel_name NULLS LAST, sog) = 1
