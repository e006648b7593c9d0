SELECT incident_id, i.mmsi, a.ts AS last_ts, a.latitude AS last_latitude, a.longitude AS last_longitude,
    b.ts AS next_ts,
    CASE WHEN abs(i.latitude) <= 90 AND abs(i.longitude) <= 180
        THEN haversine_m(a.latitude, a.longitude, i.latitude, i.longitude) END AS distance_to_scene_m
FROM incident_vessels AS i
ASOF LEFT JOIN position_per_second AS a ON a.mmsi = i.mmsi AND a.t <= i.moment
ASOF LEFT JOIN position_per_second AS b ON b.mmsi = i.mmsi AND b.t > i.moment
