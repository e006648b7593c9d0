SELECT mmsi_1, mmsi_2, min(collision_ts) AS start_ts, max(collision_ts) AS end_ts,
    date_diff('second', min(collision_ts), max(collision_ts)) AS duration_seconds, count(*) AS n_pairs,
    min(distance_m) AS min_distance_m, first(collision_ts ORDER BY round(distance_m, 3), collision_ts) AS closest_ts
FROM (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY collision_ts) AS episode
    FROM (
        SELECT *, epoch(collision_ts)
            - lag(epoch(collision_ts)) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY collision_ts) AS gap
        FROM detect_close_pairs
    )
)
GROUP BY mmsi_1, mmsi_2, episode
