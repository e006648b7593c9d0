SELECT * EXCLUDE (earlier, later), round(earlier, 9) AS avg_sog_before_10m, round(later, 9) AS avg_sog_after_10m,
    round(earlier - later, 9) AS sog_drop_10m, round(later / earlier, 9) AS sog_after_before_ratio
FROM (
    SELECT mmsi_1, mmsi_2, collision_minute, mmsi,
        count(*) FILTER (t < moment) AS points_before_10m, count(*) FILTER (t > moment) AS points_after_10m,
        avg(sog) FILTER (t < moment) AS earlier, avg(sog) FILTER (t > moment) AS later
    FROM candidate_moments JOIN moving_reports USING (mmsi)
    WHERE abs(t - moment) <= 600
    GROUP BY ALL
)
