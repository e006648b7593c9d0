SELECT row_number() OVER (ORDER BY round(distance_m, 3), time_diff_seconds, mmsi_1, mmsi_2, collision_minute)
    AS candidate_id,
    mmsi_1, mmsi_2, collision_minute, collision_ts, time_diff_seconds, distance_m
FROM encounter_candidates
QUALIFY candidate_id <= 1000000
