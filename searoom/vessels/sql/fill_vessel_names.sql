WITH announced AS (
    SELECT mmsi, make_timestamp(epoch_us(reported_at)) AS ts, min(vessel_name) AS vessel_name
    FROM vessel_statics WHERE reported_at IS NOT NULL AND trim(vessel_name, ' @') <> '' GROUP BY ALL
)
SELECT p.mmsi, p.ts, latitude, longitude,
    if(trim(p.vessel_name, ' @') <> '', p.vessel_name, coalesce(a.vessel_name, b.vessel_name)) AS vessel_name,
    CASE WHEN trim(p.vessel_name, ' @') <> '' THEN 'own' WHEN a.ts IS NOT NULL THEN 'earlier'
        WHEN b.ts IS NOT NULL THEN 'later' ELSE 'none' END AS name_source
FROM dedup_positions AS p
ASOF LEFT JOIN announced AS a ON a.mmsi = p.mmsi AND a.ts <= p.ts
ASOF LEFT JOIN announced AS b ON b.mmsi = p.mmsi AND b.ts > p.ts
