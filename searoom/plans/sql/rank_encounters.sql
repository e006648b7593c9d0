SELECT (row_number() OVER (
        ORDER BY round(s.score, 6), round(c.distance_m, 3), c.time_diff_seconds, mmsi_1, mmsi_2, collision_minute
    ))::INTEGER AS score_rank, c.*, s.score
FROM encounter_candidates AS c JOIN encounter_scores AS s USING (mmsi_1, mmsi_2, collision_minute)
QUALIFY score_rank <= 100
