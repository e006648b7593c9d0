SELECT area_id, mmsi, ts, latitude, longitude,
    haversine_m(latitude, longitude, center_latitude, center_longitude) AS distance_from_center_m
FROM dedup_positions JOIN watch_areas ON haversine_m(latitude, longitude, center_latitude, center_longitude) <= radius_m
