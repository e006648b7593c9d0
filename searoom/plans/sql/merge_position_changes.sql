WITH deciding AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM position_changes
    WHERE change_kind IN ('upsert', 'delete') AND mmsi IS NOT NULL AND ts IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts, latitude, longitude
        ORDER BY delivered_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM dedup_positions ANTI JOIN deciding USING (mmsi, ts, latitude, longitude)
UNION ALL
SELECT mmsi, ts, vessel_name, latitude, longitude, sog, change_id FROM deciding
WHERE change_kind = 'upsert' AND sog BETWEEN 0.5 AND 60
