SELECT mmsi, ts, vessel_name, latitude, longitude, sog
FROM dedup_positions JOIN track_segments USING (mmsi, ts, latitude, longitude)
WHERE prev_ts IS NULL OR time_gap_seconds > 3600 OR implied_speed_knots <= 80
