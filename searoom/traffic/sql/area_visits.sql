WITH steps AS (
    SELECT *, lag(t) OVER vessel AS previous_t, lead(t) OVER vessel AS next_t
    FROM position_per_second WINDOW vessel AS (PARTITION BY mmsi ORDER BY ts)
), inside AS (
    SELECT *, (lag(t) OVER (PARTITION BY area_id, mmsi ORDER BY ts) = previous_t AND t
        - previous_t <= 3600) IS NOT TRUE AS enters
    FROM steps JOIN watch_areas ON haversine_m(latitude, longitude, center_latitude, center_longitude) <= radius_m
)
SELECT area_id, mmsi, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_positions,
    (max(next_t) - max(t) BETWEEN 1 AND 3600) IS TRUE AS seen_leaving
FROM (SELECT *, count(*) FILTER (enters) OVER (PARTITION BY area_id, mmsi ORDER BY ts) AS visit FROM inside)
GROUP BY area_id, mmsi, visit
