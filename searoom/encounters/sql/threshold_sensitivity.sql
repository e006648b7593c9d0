WITH near AS MATERIALIZED (
    SELECT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, abs(a.t - b.t) AS seconds_apart,
        haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) AS metres_apart
    FROM (SELECT *, t // 120 + unnest([-1, 0, 1]) AS slot FROM clean_tracks) AS a
    JOIN clean_tracks AS b ON b.t // 120 = a.slot AND abs(a.t - b.t) <= 120
    WHERE a.mmsi < b.mmsi AND metres_apart <= 500
)
SELECT max_distance_m, max_time_diff_seconds, count(mmsi_1) AS n_pairs,
    count(DISTINCT (mmsi_1, mmsi_2)) FILTER (mmsi_1 IS NOT NULL) AS n_vessel_pairs
FROM (
    SELECT max_distance_m, unnest([10, 30, 60, 120]) AS max_time_diff_seconds
    FROM (SELECT unnest([25, 50, 100, 250, 500]) AS max_distance_m)
)
LEFT JOIN near ON metres_apart <= max_distance_m AND seconds_apart <= max_time_diff_seconds
GROUP BY ALL
