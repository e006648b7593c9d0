SELECT mmsi_1, mmsi_2, floor(epoch(collision_ts) / 60)::BIGINT AS collision_minute, * EXCLUDE (mmsi_1, mmsi_2)
FROM detect_close_pairs
QUALIFY row_number() OVER (
    PARTITION BY mmsi_1, mmsi_2, collision_minute ORDER BY round(distance_m, 3), time_diff_seconds, ts_1, ts_2
) = 1
