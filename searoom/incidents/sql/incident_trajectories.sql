SELECT incident_id, mmsi,
    coalesce(nullif(if(mmsi = mmsi_1, vessel_name_1, vessel_name_2), ''), 'MMSI ' || mmsi) AS display_name,
    ts, t - moment AS seconds_from_event, r.latitude, r.longitude, sog
FROM incident_vessels JOIN moving_reports AS r USING (mmsi)
WHERE abs(t - moment) <= 600
