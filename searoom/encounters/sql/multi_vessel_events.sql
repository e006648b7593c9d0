WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY collision_ts, mmsi_1, mmsi_2) AS id FROM encounter_candidates
), sides AS MATERIALIZED (
    SELECT id, collision_ts, distance_m, unnest([mmsi_1, mmsi_2]) AS mmsi FROM numbered
), links AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS other FROM sides AS a JOIN sides AS b USING (mmsi)
    WHERE abs(epoch(a.collision_ts) - epoch(b.collision_ts)) <= 600
), reached AS (
    SELECT id AS origin, id FROM links GROUP BY id HAVING min(other) = id
    UNION
    SELECT origin, other FROM reached JOIN links USING (id)
)
SELECT opening.mmsi_1 AS first_mmsi, min(sides.collision_ts) AS start_ts, max(sides.collision_ts) AS end_ts,
    count(DISTINCT sides.id) AS n_candidates, count(DISTINCT mmsi) AS n_vessels,
        list(DISTINCT mmsi ORDER BY mmsi) AS vessels,
    min(sides.distance_m) AS min_distance_m
FROM sides
JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) AS labelled USING (id)
JOIN numbered AS opening ON opening.id = labelled.origin
GROUP BY labelled.origin, opening.mmsi_1
HAVING n_vessels >= 3
