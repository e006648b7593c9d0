SELECT mmsi, ts, latitude, longitude, time_gap_seconds,
    haversine_m(prev_latitude, prev_longitude, latitude, longitude) AS segment_distance_m,
    if(time_gap_seconds = 0, 'same_time', 'too_fast') AS reason
FROM (
    SELECT *, t - lag(t) OVER day AS time_gap_seconds, lag(latitude) OVER day AS prev_latitude,
        lag(longitude) OVER day AS prev_longitude
    FROM timely_positions
    WINDOW day AS (PARTITION BY mmsi, ts::DATE ORDER BY ts, latitude, longitude)
)
WHERE time_gap_seconds = 0 OR time_gap_seconds <= 3600 AND segment_distance_m / time_gap_seconds * 3600 / 1852 > 80
