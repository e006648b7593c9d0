SELECT mmsi_1, mmsi_2, collision_minute,
    greatest(vessel_1_sog_drop_10m, vessel_2_sog_drop_10m) AS max_sog_drop_10m,
    least(vessel_1_sog_after_before_ratio, vessel_2_sog_after_before_ratio) AS min_sog_after_before_ratio,
    vessel_1_sog_after_before_ratio >= 0.8 AND vessel_2_sog_after_before_ratio >= 0.8 AS both_continue_after_collision,
    (vessel_1_avg_sog_before_10m >= 2 AND vessel_1_avg_sog_after_10m IS NULL
        OR vessel_2_avg_sog_before_10m >= 2 AND vessel_2_avg_sog_after_10m IS NULL) IS TRUE
            AS one_vessel_disappears_after
FROM encounter_features JOIN encounter_validation USING (mmsi_1, mmsi_2, collision_minute)
WHERE verdict = 'valid'
