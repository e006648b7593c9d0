SELECT DISTINCT mmsi, ts, t, latitude, longitude FROM timely_reports WHERE sog BETWEEN 0.5 AND 60
