SELECT mmsi_1, mmsi_2, collision_minute, time_diff_seconds, distance_m, collision_ts, collision_latitude,
    collision_longitude,
    0.4 * raw_min_distance_m + 0.1 * time_diff_seconds + 0.2 * movement_balance_penalty + 0.001 * close_duration_seconds
        + 0.2 * long_close_penalty + raw_density_penalty + duplicate_penalty + post_collision_speed_penalty
        + rescue_penalty + service_vessel_penalty AS score
FROM encounter_penalties
JOIN encounter_features USING (mmsi_1, mmsi_2, collision_minute)
JOIN encounter_candidates USING (mmsi_1, mmsi_2, collision_minute)
