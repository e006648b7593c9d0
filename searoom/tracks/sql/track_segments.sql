SELECT mmsi, ts, latitude, longitude, prev_ts,
    date_diff('second', prev_ts, ts) AS time_gap_seconds,
    haversine_m(prev_latitude, prev_longitude, latitude, longitude) AS segment_distance_m,
    segment_distance_m / nullif(time_gap_seconds, 0) * 3600 / 1852 AS implied_speed_knots
FROM (
    SELECT *, lag(ts) OVER day AS prev_ts, lag(latitude) OVER day AS prev_latitude,
        lag(longitude) OVER day AS prev_longitude
    FROM dedup_positions
    WINDOW day AS (PARTITION BY mmsi, ts::DATE ORDER BY ts, latitude, longitude)
)
