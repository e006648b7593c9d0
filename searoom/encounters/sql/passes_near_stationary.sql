SELECT a.mmsi AS moving_mmsi, b.mmsi AS stationary_mmsi, date_trunc('minute', a.ts) AS minute_start,
    count(*) AS n_pairs,
    min(haversine_m(a.latitude, a.longitude, b.latitude, b.longitude)) AS min_distance_m, max(a.sog) AS max_sog
FROM (SELECT *, t // 120 + unnest([-1, 0, 1]) AS slot FROM clean_tracks WHERE sog >= 2) AS a
JOIN (SELECT DISTINCT mmsi, t, latitude, longitude FROM stationary_reports) AS b
    ON b.t // 120 = a.slot AND abs(a.t - b.t) <= 120
WHERE a.mmsi <> b.mmsi AND haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) <= 100
GROUP BY ALL
