SELECT * EXCLUDE (spent), coalesce(spent, 0) AS vessel_minutes, n_candidates / spent AS encounter_rate
FROM (
    SELECT floor(collision_latitude / 0.05)::BIGINT AS lat_bin, floor(collision_longitude / 0.05)::BIGINT AS lon_bin,
        count(*) AS n_candidates, count(DISTINCT (mmsi_1, mmsi_2)) AS n_vessel_pairs, min(distance_m) AS min_distance_m
    FROM encounter_candidates GROUP BY ALL
)
LEFT JOIN (
    SELECT floor(latitude / 0.05)::BIGINT AS lat_bin, floor(longitude / 0.05)::BIGINT AS lon_bin,
        count(DISTINCT (mmsi, t // 60)) AS spent
    FROM clean_tracks WHERE ts::DATE BETWEEN '2021-12-01' AND '2021-12-31' GROUP BY ALL
) USING (lat_bin, lon_bin)
