SELECT mmsi, ts AS start_ts, latitude AS start_latitude, longitude AS start_longitude, end_ts, gap_seconds,
    haversine_m(latitude, longitude, end_latitude, end_longitude) AS distance_m,
    distance_m / gap_seconds * 3600 / 1852 AS implied_speed_knots
FROM (
    SELECT *, lead(ts) OVER vessel AS end_ts, lead(t) OVER vessel - t AS gap_seconds,
        lead(latitude) OVER vessel AS end_latitude, lead(longitude) OVER vessel AS end_longitude
    FROM position_per_second
    WINDOW vessel AS (PARTITION BY mmsi ORDER BY ts)
)
WHERE gap_seconds > 600
