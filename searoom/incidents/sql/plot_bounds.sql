SELECT incident_id,
    min(latitude) - greatest(0.15 * (max(latitude) - min(latitude)), 0.01) AS min_lat,
    max(latitude) + greatest(0.15 * (max(latitude) - min(latitude)), 0.01) AS max_lat,
    min(longitude) - greatest(0.15 * (max(longitude) - min(longitude)), 0.01) AS min_lon,
    max(longitude) + greatest(0.15 * (max(longitude) - min(longitude)), 0.01) AS max_lon
FROM incident_trajectories
GROUP BY incident_id
