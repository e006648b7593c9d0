WITH RECURSIVE companions AS (
    SELECT unnest([mmsi_1, mmsi_2]) AS mmsi, unnest([mmsi_2, mmsi_1]) AS other
    FROM (SELECT mmsi_1, mmsi_2 FROM encounter_candidates GROUP BY ALL HAVING count(*) >= 10)
), reached AS (
    SELECT mmsi, other FROM companions
    UNION
    SELECT reached.mmsi, companions.other FROM reached JOIN companions ON companions.mmsi = reached.other
)
SELECT mmsi, n_companions, min(other) AS group_mmsi, count(*) AS group_size
FROM reached JOIN (SELECT mmsi, count(*) AS n_companions FROM companions GROUP BY 1) USING (mmsi)
GROUP BY ALL
