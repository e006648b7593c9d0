SELECT mmsi, ts::DATE AS event_date, count(*) AS n_steps, count(*) FILTER (impossible) AS n_impossible,
    max(segment_distance_m) FILTER (impossible) AS max_jump_m
FROM (
    SELECT *, segment_distance_m > 1852 AND time_gap_seconds <= 3600
        AND (time_gap_seconds = 0 OR implied_speed_knots > 80) AS impossible
    FROM track_segments WHERE prev_ts IS NOT NULL
)
GROUP BY ALL
HAVING n_impossible >= 10 AND 5 * n_impossible >= n_steps
