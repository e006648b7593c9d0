SELECT mmsi_1, mmsi_2, c.collision_minute, count(*) AS close_event_count,
    min(other.collision_ts) AS first_close_ts, max(other.collision_ts) AS last_close_ts,
    date_diff('second', min(other.collision_ts), max(other.collision_ts)) AS close_duration_seconds
FROM encounter_candidates AS c JOIN encounter_candidates AS other USING (mmsi_1, mmsi_2)
WHERE abs(epoch(other.collision_ts) - epoch(c.collision_ts)) <= 600
GROUP BY ALL
