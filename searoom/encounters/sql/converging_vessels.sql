WITH latest AS (
    SELECT *, date_trunc('minute', ts) AS minute_start,
        sog * 1852 / 3600 * sin(radians(cog)) AS east, sog * 1852 / 3600 * cos(radians(cog)) AS north
    FROM moving_reports WHERE cog >= 0 AND cog < 360 AND NOT isnan(cog)
    QUALIFY row_number() OVER (PARTITION BY mmsi, minute_start ORDER BY ts DESC, latitude, longitude, sog, cog) = 1
), paired AS (
    SELECT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, minute_start, b.east - a.east AS vx, b.north - a.north AS vy,
        a.sog AS sog_1, a.cog AS cog_1, b.sog AS sog_2, b.cog AS cog_2,
        greatest(a.t, b.t) AS later, b.longitude - a.longitude AS sweep,
        (CASE WHEN sweep > 180 THEN sweep - 360 WHEN sweep < -180 THEN sweep + 360 ELSE sweep END)
            * 111195 * cos(radians((a.latitude + b.latitude) / 2)) + b.east * (later - b.t)
                - a.east * (later - a.t) AS x,
        (b.latitude - a.latitude) * 111195 + b.north * (later - b.t) - a.north * (later - a.t) AS y,
        -(x * vx + y * vy) / nullif(vx * vx + vy * vy, 0) AS ahead
    FROM latest AS a JOIN latest AS b USING (minute_start)
    WHERE a.mmsi < b.mmsi AND haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) <= 1852
)
SELECT mmsi_1, mmsi_2, minute_start, round(ahead, 3) AS tcpa_seconds,
    round(sqrt(pow(x + vx * ahead, 2) + pow(y + vy * ahead, 2)), 3) AS dcpa_m,
    later, degrees(atan2(x, y)) AS bearing, sog_1, cog_1, sog_2, cog_2
FROM paired
WHERE tcpa_seconds > 0 AND tcpa_seconds <= 600 AND dcpa_m <= 100
