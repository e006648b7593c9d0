SELECT incident_id, mmsi, a.n AS n_points, a.ts AS start_ts, a.latitude AS start_latitude,
    a.longitude AS start_longitude,
    b.ts AS end_ts, b.latitude AS end_latitude, b.longitude AS end_longitude
FROM numbered_tracks AS a JOIN numbered_tracks AS b USING (incident_id, mmsi)
WHERE a.idx = 0 AND b.idx = b.n - 1
