SELECT *, row_number() OVER (PARTITION BY incident_id, mmsi ORDER BY ts, latitude, longitude) - 1 AS idx,
    count(*) OVER (PARTITION BY incident_id, mmsi) AS n
FROM incident_trajectories
