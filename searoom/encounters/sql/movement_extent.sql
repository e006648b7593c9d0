SELECT * EXCLUDE (south, west, north, east), haversine_m(south, west, north, east) AS bbox_distance_m
FROM (
    SELECT mmsi_1, mmsi_2, collision_minute, mmsi, count(*) AS point_count, avg(sog) AS avg_sog,
        min(latitude) AS south, min(longitude) AS west, max(latitude) AS north, max(longitude) AS east
    FROM candidate_moments JOIN moving_reports USING (mmsi)
    WHERE abs(t - moment) <= 1200
    GROUP BY ALL
)
