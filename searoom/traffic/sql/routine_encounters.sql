SELECT *, in_mooring_zone OR are_companions OR has_service_craft AS is_routine
FROM (
    SELECT mmsi_1, mmsi_2, collision_minute, score,
        EXISTS (
            FROM mooring_zones
            WHERE lat_bin = floor(collision_latitude / 0.005) AND lon_bin = floor(collision_longitude / 0.005)
        ) AS in_mooring_zone,
        (
            SELECT count(*) >= 10 FROM encounter_candidates AS c WHERE c.mmsi_1 = s.mmsi_1 AND c.mmsi_2 = s.mmsi_2
        ) AS are_companions,
        EXISTS (
            FROM upsert_vessel_register
            WHERE mmsi IN (mmsi_1, mmsi_2) AND ship_type IN ('Pilot', 'SAR', 'Tug', 'Law enforcement')
        ) AS has_service_craft
    FROM encounter_scores AS s
)
