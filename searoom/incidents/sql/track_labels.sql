SELECT incident_id, mmsi, idx, ts, latitude, longitude, strftime(ts, '%H:%M:%S') AS time_label
FROM numbered_tracks
WHERE n > 4 AND idx IN (0, n // 3, 2 * n // 3, n - 1)
