SELECT mmsi, make_timestamp(t * 1000000) AS ts, latitude, longitude, interpolated
FROM known_positions
WHERE second(ts) = 0
