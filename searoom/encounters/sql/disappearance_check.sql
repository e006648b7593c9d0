SELECT mmsi_1, mmsi_2, collision_minute, mmsi,
    (SELECT count(*) FROM feed_reports AS r WHERE r.mmsi = c.mmsi AND r.t - c.moment BETWEEN 1 AND 600)
        AS n_reports_after,
    CASE
        WHEN EXISTS (FROM stationary_reports AS r WHERE r.mmsi = c.mmsi AND r.t - c.moment BETWEEN 1 AND 600)
            THEN 'stopped'
        WHEN EXISTS (FROM feed_reports AS r WHERE r.mmsi = c.mmsi AND r.t - c.moment BETWEEN 1 AND 600) THEN 'garbled'
        ELSE 'silent'
    END AS fate,
    (SELECT min(ts) FROM moving_reports AS r WHERE r.mmsi = c.mmsi AND r.t > c.moment) AS next_moving_ts
FROM candidate_moments AS c JOIN speed_behavior USING (mmsi_1, mmsi_2, collision_minute, mmsi)
WHERE avg_sog_before_10m >= 2 AND avg_sog_after_10m IS NULL
