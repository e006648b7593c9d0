WITH steps AS (
    SELECT *, epoch(ts)::BIGINT AS t, date_diff('second', lag(ts) OVER day, ts) AS gap,
        lag(latitude) OVER day AS prev_latitude, lag(longitude) OVER day AS prev_longitude
    FROM merge_position_changes
    WHERE ts::DATE BETWEEN '2021-12-01' AND '2021-12-31'
    WINDOW day AS (PARTITION BY mmsi, ts::DATE ORDER BY ts, latitude, longitude)
), corrected AS MATERIALIZED (
    SELECT * FROM steps
    WHERE gap IS NULL OR gap > 3600
        OR haversine_m(prev_latitude, prev_longitude, latitude, longitude) / nullif(gap, 0) * 3600 / 1852 <= 80
), fresh AS (
    SELECT a.mmsi AS mmsi_1, a.ts AS ts_1, b.mmsi AS mmsi_2, b.ts AS ts_2,
        haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) AS new_distance_m,
        (a.vessel_name, a.latitude, a.longitude, a.sog, b.vessel_name, b.latitude, b.longitude, b.sog) AS new_values
    FROM (SELECT *, t // 30 + unnest([-1, 0, 1]) AS slot FROM corrected) AS a
    JOIN corrected AS b ON b.t // 30 = a.slot AND abs(a.t - b.t) <= 30
    WHERE a.mmsi < b.mmsi AND a.ts::DATE = b.ts::DATE AND new_distance_m <= 100
        AND abs(a.latitude - b.latitude) <= 0.002 AND abs(a.longitude - b.longitude) <= 0.004
), stale AS (
    SELECT mmsi_1, ts_1, mmsi_2, ts_2, distance_m AS old_distance_m,
        (vessel_name_1, latitude_1, longitude_1, sog_1, vessel_name_2, latitude_2, longitude_2, sog_2) AS old_values
    FROM detect_close_pairs
)
SELECT mmsi_1, ts_1, mmsi_2, ts_2, ts_1::DATE AS event_date,
    CASE WHEN old_distance_m IS NULL THEN 'added' WHEN new_distance_m IS NULL
        THEN 'removed' ELSE 'changed' END AS change_kind,
    old_distance_m, new_distance_m
FROM stale FULL JOIN fresh USING (mmsi_1, ts_1, mmsi_2, ts_2)
WHERE old_values IS DISTINCT FROM new_values
