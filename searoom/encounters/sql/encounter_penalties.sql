SELECT mmsi_1, mmsi_2, collision_minute,
    if(time_diff_seconds = 0 AND abs(latitude_1 - latitude_2) < 0.000001 AND abs(longitude_1 - longitude_2) < 0.000001
        AND abs(sog_1 - sog_2) < 0.01, 100000, 0)::DOUBLE AS duplicate_penalty,
    (CASE WHEN close_duration_seconds > 1800 THEN 80 WHEN close_duration_seconds > 900 THEN 30
        WHEN close_duration_seconds > 300 THEN 10 ELSE 0 END)::DOUBLE AS long_close_penalty,
    abs(vessel_1_movement_m - vessel_2_movement_m) / 150 AS movement_balance_penalty,
    (CASE WHEN raw_close_event_count > 1000 THEN 80 WHEN raw_close_event_count > 500 THEN 40
        WHEN raw_close_event_count > 200 THEN 15 ELSE 0 END)::DOUBLE AS raw_density_penalty,
    (CASE WHEN one_vessel_disappears_after THEN -60 WHEN both_continue_after_collision THEN 80
        WHEN max_sog_drop_10m >= 4 OR min_sog_after_before_ratio <= 0.55 THEN -10
        ELSE 0 END)::DOUBLE AS post_collision_speed_penalty,
    if(regexp_matches(concat(vessel_name_1, '|', vessel_name_2), 'RESCUE|LIFEGUARD'), 150, 0)::DOUBLE AS rescue_penalty,
    if(regexp_matches(concat(vessel_name_1, '|', vessel_name_2), 'PILOT|KBV|SOUND SUPPORTER'), 80, 0)::DOUBLE
        AS service_vessel_penalty
FROM encounter_flags
JOIN encounter_features USING (mmsi_1, mmsi_2, collision_minute)
JOIN encounter_candidates USING (mmsi_1, mmsi_2, collision_minute)
