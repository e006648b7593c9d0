SELECT ts, floor(epoch(ts) / 10)::BIGINT AS time_bucket, mmsi, vessel_name, latitude, longitude, sog,
    from_center_m / 1000 AS distance_from_center_km
FROM judged_reports
WHERE verdict = 'kept'
