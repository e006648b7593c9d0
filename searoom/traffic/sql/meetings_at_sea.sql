WITH at_sea AS (
    SELECT DISTINCT mmsi, ts, t, latitude, longitude FROM located_reports
    ANTI JOIN port_areas ON haversine_m(latitude, longitude, center_latitude, center_longitude) <= radius_m
    WHERE sog >= 0 AND sog < 2
), near AS (
    SELECT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, a.ts AS ts_1, b.ts AS ts_2,
        least(a.latitude, b.latitude) AS south, least(a.longitude, b.longitude) AS west,
        haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) AS distance_m,
        a.t - lag(a.t) OVER (PARTITION BY a.mmsi, b.mmsi ORDER BY a.t) AS gap
    FROM at_sea AS a JOIN at_sea AS b ON b.t BETWEEN a.t - 180 AND a.t + 180
    WHERE a.mmsi < b.mmsi AND distance_m <= 500
)
SELECT mmsi_1, mmsi_2, greatest(min(ts_1), min(ts_2)) AS first_ts, least(max(ts_1), max(ts_2)) AS last_ts,
    date_diff('second', first_ts, last_ts) AS duration_seconds, count(*) AS n_pairs,
    min(distance_m) AS min_distance_m, min(south) AS south_latitude, min(west) AS west_longitude
FROM (SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY ts_1) AS spell FROM near)
GROUP BY mmsi_1, mmsi_2, spell
HAVING duration_seconds >= 600
