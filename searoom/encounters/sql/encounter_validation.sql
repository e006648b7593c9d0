SELECT mmsi_1, mmsi_2, collision_minute,
    CASE
        WHEN vessel_1_points < 2 OR vessel_2_points < 2 THEN 'too_few_points'
        WHEN vessel_1_movement_m < 50 OR vessel_2_movement_m < 50 THEN 'too_little_movement'
        WHEN raw_close_event_count > 5000 THEN 'too_dense'
        ELSE 'valid'
    END AS verdict
FROM encounter_features
