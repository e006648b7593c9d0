SELECT incident_id, mmsi, a.idx, a.latitude AS from_latitude, a.longitude AS from_longitude,
    b.latitude AS to_latitude, b.longitude AS to_longitude
FROM numbered_tracks AS a JOIN numbered_tracks AS b USING (incident_id, mmsi)
WHERE b.idx = a.idx + 1 AND list_contains(range(0, a.n, greatest(1, a.n // 6)), a.idx)
