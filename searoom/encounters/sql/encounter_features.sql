WITH vessel AS (
    SELECT mmsi_1, mmsi_2, collision_minute, mmsi, point_count AS points, bbox_distance_m AS movement_m, avg_sog,
        avg_sog_before_10m, avg_sog_after_10m, sog_drop_10m, sog_after_before_ratio, points_before_10m, points_after_10m
    FROM movement_extent JOIN speed_behavior USING (mmsi_1, mmsi_2, collision_minute, mmsi)
)
SELECT * EXCLUDE (first_close_ts, last_close_ts)
FROM (
    SELECT mmsi_1, mmsi_2, collision_minute, COLUMNS('.*(?:points|movement|sog).*') AS "vessel_1_\0"
        FROM vessel WHERE mmsi = mmsi_1
)
JOIN (
    SELECT mmsi_1, mmsi_2, collision_minute, COLUMNS('.*(?:points|movement|sog).*') AS "vessel_2_\0"
        FROM vessel WHERE mmsi = mmsi_2
) USING (mmsi_1, mmsi_2, collision_minute)
JOIN encounter_duration USING (mmsi_1, mmsi_2, collision_minute)
JOIN encounter_density USING (mmsi_1, mmsi_2, collision_minute)
