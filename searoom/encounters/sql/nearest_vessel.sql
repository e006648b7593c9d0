SELECT mmsi, ts, count(*) AS n_neighbours, first(other ORDER BY apart, other) AS nearest_mmsi, min(apart) AS distance_m
FROM (
    SELECT a.mmsi, ts, b.mmsi AS other, round(haversine_m(a.latitude, a.longitude, b.latitude, b.longitude), 3) AS apart
    FROM resample_tracks AS a JOIN resample_tracks AS b USING (ts)
    WHERE a.mmsi <> b.mmsi AND haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) <= 1852
)
GROUP BY ALL
