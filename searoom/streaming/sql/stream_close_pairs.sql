SELECT a.mmsi AS mmsi_1, a.ts AS ts_1, a.latitude AS latitude_1, a.longitude AS longitude_1,
    b.mmsi AS mmsi_2, b.ts AS ts_2, b.latitude AS latitude_2, b.longitude AS longitude_2,
    abs(a.t - b.t) AS time_diff_seconds, haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) AS distance_m
FROM (SELECT *, t // 30 + unnest([-1, 0, 1]) AS slot FROM timely_positions) AS a
JOIN timely_positions AS b ON b.t // 30 = a.slot AND abs(a.t - b.t) <= 30
WHERE a.mmsi < b.mmsi AND distance_m <= 100
    AND abs(a.latitude - b.latitude) <= 0.002 AND abs(a.longitude - b.longitude) <= 0.004
