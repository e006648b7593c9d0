SELECT area_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels,
    avg(sog) AS avg_sog, max(sog) AS max_sog
FROM timely_reports JOIN watch_areas ON haversine_m(latitude, longitude, center_latitude, center_longitude) <= radius_m
WHERE sog BETWEEN 0.5 AND 60
GROUP BY ALL
