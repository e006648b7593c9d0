SELECT r.ts, r.mmsi, r.vessel_name, r.latitude, r.longitude, r.sog,
    coalesce(nullif(trim(if(r.mmsi = mmsi_1, vessel_name_1, vessel_name_2), ' '), ''), 'MMSI ' || r.mmsi)
        AS display_name
FROM rank_encounters JOIN moving_reports AS r ON r.mmsi IN (mmsi_1, mmsi_2) AND abs(r.t - epoch(collision_ts)) <= 600
WHERE score_rank = 1
