SELECT mmsi,
    first(vessel_name ORDER BY reported_at DESC, vessel_name) FILTER (trim(vessel_name, ' @') <> '') AS vessel_name,
    first(ship_type ORDER BY reported_at DESC, ship_type) FILTER (ship_type NOT IN ('', 'Undefined')) AS ship_type,
    first(length_m ORDER BY reported_at DESC, length_m) FILTER (length_m > 0) AS length_m,
    make_timestamp(epoch_us(min(reported_at))) AS first_reported_at,
    make_timestamp(epoch_us(max(reported_at))) AS last_reported_at
FROM vessel_statics
WHERE mmsi IS NOT NULL AND reported_at IS NOT NULL
GROUP BY mmsi
