SELECT mmsi_1, mmsi_2, collision_minute, count(apart) AS n_seconds,
    make_timestamp(first(t ORDER BY apart, t) FILTER (apart IS NOT NULL) * 1000000) AS closest_ts,
    min(apart) AS closest_distance_m
FROM (
    SELECT c.*, round(haversine_m(a.latitude, a.longitude, b.latitude, b.longitude), 3) AS apart
    FROM (
        SELECT mmsi_1, mmsi_2, collision_minute, epoch(collision_ts)::BIGINT + unnest(generate_series(-60, 60)) AS t
        FROM encounter_candidates
    ) AS c
    LEFT JOIN known_positions AS a ON a.mmsi = c.mmsi_1 AND a.t = c.t
    LEFT JOIN known_positions AS b ON b.mmsi = c.mmsi_2 AND b.t = c.t
)
GROUP BY ALL
