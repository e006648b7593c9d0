SELECT mmsi_1, mmsi_2, collision_minute, count(*) AS raw_close_event_count,
    min(p.distance_m) AS raw_min_distance_m, max(p.distance_m) AS raw_max_distance_m
FROM encounter_candidates AS c JOIN detect_close_pairs AS p USING (mmsi_1, mmsi_2)
WHERE abs(epoch(p.collision_ts) - epoch(c.collision_ts)) <= 90
GROUP BY ALL
