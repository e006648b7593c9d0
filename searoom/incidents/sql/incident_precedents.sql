WITH places AS (
    SELECT incident_id, k.mmsi, step, k.latitude, k.longitude
    FROM (SELECT *, unnest(range(-600, 601, 60)) AS step FROM incidents WHERE mmsi_1 <> mmsi_2)
    JOIN clean_tracks AS k ON k.mmsi IN (mmsi_1, mmsi_2) AND k.t BETWEEN epoch(event_ts) - 600 AND epoch(event_ts) + 600
    QUALIFY row_number() OVER (
        PARTITION BY incident_id, k.mmsi, step ORDER BY abs(k.t - epoch(event_ts) - step), k.t
    ) = 1
), profiles AS (
    SELECT incident_id, epoch(event_ts) AS t, outcome,
        list(haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) ORDER BY step) AS distances
    FROM places AS a JOIN places AS b USING (incident_id, step) JOIN incidents USING (incident_id)
    WHERE a.mmsi < b.mmsi
    GROUP BY ALL
), compared AS (
    SELECT a.incident_id, b.incident_id AS precedent_id, b.outcome AS precedent_outcome,
        list_distance(a.distances, b.distances) / sqrt(21) AS difference_m
    FROM profiles AS a JOIN profiles AS b ON b.t < a.t - 1200 AND b.outcome IN ('collision', 'near_miss', 'routine')
)
SELECT incident_id,
    (row_number() OVER (PARTITION BY incident_id ORDER BY round(difference_m, 3), precedent_id))::INT AS precedent_rank,
    precedent_id, precedent_outcome, difference_m
FROM compared
QUALIFY precedent_rank <= 5
