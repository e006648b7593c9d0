SELECT a.ts::DATE AS event_date,
    a.mmsi AS mmsi_1, a.vessel_name AS vessel_name_1, a.ts AS ts_1,
    a.latitude AS latitude_1, a.longitude AS longitude_1, a.sog AS sog_1,
    b.mmsi AS mmsi_2, b.vessel_name AS vessel_name_2, b.ts AS ts_2,
    b.latitude AS latitude_2, b.longitude AS longitude_2, b.sog AS sog_2,
    abs(a.t - b.t) AS time_diff_seconds,
    haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) AS distance_m,
    make_timestamp((a.t + b.t) // 2 * 1000000) AS collision_ts,
    (a.latitude + b.latitude) / 2 AS collision_latitude, (a.longitude + b.longitude) / 2 AS collision_longitude
FROM (SELECT *, t // 30 + unnest([-1, 0, 1]) AS slot FROM clean_tracks) AS a
JOIN clean_tracks AS b ON b.t // 30 = a.slot AND abs(a.t - b.t) <= 30
WHERE a.mmsi < b.mmsi AND a.ts::DATE = b.ts::DATE AND a.ts::DATE BETWEEN '2021-12-01' AND '2021-12-31'
    AND abs(a.latitude - b.latitude) <= 0.002 AND abs(a.longitude - b.longitude) <= 0.004 AND distance_m <= 100
