SELECT incident_id, outcome,
    CASE
        WHEN event_ts IS NULL OR (i.mmsi_1 <> i.mmsi_2) IS NOT TRUE THEN 'incomplete'
        WHEN min(s.score) IS NOT NULL THEN 'scored'
        WHEN count(c.mmsi_1) > 0 THEN 'rejected'
        ELSE 'missed'
    END AS match_status,
    count(c.mmsi_1) AS n_candidates, min(s.score) AS best_score
FROM incidents AS i
LEFT JOIN encounter_candidates AS c ON c.mmsi_1 = least(i.mmsi_1, i.mmsi_2) AND c.mmsi_2 = greatest(i.mmsi_1, i.mmsi_2)
    AND abs(epoch_us(c.collision_ts) - epoch_us(event_ts)) <= 300 * 1000000
LEFT JOIN encounter_scores AS s
    ON s.mmsi_1 = c.mmsi_1 AND s.mmsi_2 = c.mmsi_2 AND s.collision_minute = c.collision_minute
GROUP BY incident_id, outcome, event_ts, i.mmsi_1, i.mmsi_2
