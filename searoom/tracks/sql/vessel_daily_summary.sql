SELECT mmsi, ts::DATE AS event_date, count(*) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts,
    avg(sog) AS avg_sog, max(sog) AS max_sog,
    sum(CASE WHEN gap <= 3600 THEN haversine_m(prev_latitude, prev_longitude, latitude, longitude) ELSE 0 END)
        AS sailed_m
FROM (
    SELECT *, t - lag(t) OVER day AS gap, lag(latitude) OVER day AS prev_latitude,
        lag(longitude) OVER day AS prev_longitude
    FROM clean_tracks
    WINDOW day AS (PARTITION BY mmsi, ts::DATE ORDER BY ts)
)
GROUP BY ALL
