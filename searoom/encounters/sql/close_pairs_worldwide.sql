SELECT a.mmsi AS mmsi_1, a.ts AS ts_1, b.mmsi AS mmsi_2, b.ts AS ts_2, abs(a.t - b.t) AS time_diff_seconds,
    haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) AS distance_m
FROM (SELECT *, t // 30 + unnest([-1, 0, 1]) AS slot FROM clean_tracks) AS a
JOIN clean_tracks AS b ON b.t // 30 = a.slot AND abs(a.t - b.t) <= 30
WHERE a.mmsi < b.mmsi AND distance_m <= 100
