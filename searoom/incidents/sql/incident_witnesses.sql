SELECT incident_id, mmsi, count(*) AS n_positions, min(ts) AS first_ts, max(ts) AS last_ts,
    min(haversine_m(i.latitude, i.longitude, r.latitude, r.longitude)) AS min_distance_m
FROM incidents AS i
JOIN (SELECT DISTINCT mmsi, ts, t, latitude, longitude FROM located_reports) AS r
    ON r.t BETWEEN epoch_us(event_ts) // 1000000 - 600 AND epoch_us(event_ts) // 1000000 + 600
WHERE abs(i.latitude) <= 90 AND abs(i.longitude) <= 180 AND (mmsi IN (mmsi_1, mmsi_2)) IS NOT TRUE
    AND haversine_m(i.latitude, i.longitude, r.latitude, r.longitude) <= 1852
GROUP BY ALL
