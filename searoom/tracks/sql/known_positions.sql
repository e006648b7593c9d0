-- Each vessel's position at every second at which it is reported or can be interpolated.
SELECT mmsi, t + elapsed AS t, elapsed > 0 AS interpolated,
    CASE WHEN elapsed = 0 THEN latitude ELSE latitude + north * (elapsed / gap) END AS latitude,
    CASE WHEN elapsed = 0 THEN longitude ELSE longitude + east * (elapsed / gap) END AS longitude
FROM (
    SELECT *, unnest(range(CASE WHEN gap <= 300 AND abs(east) <= 180 THEN gap ELSE 1 END)) AS elapsed
    FROM (
        SELECT mmsi, t, latitude, longitude, lead(t) OVER vessel - t AS gap,
            lead(latitude) OVER vessel - latitude AS north, lead(longitude) OVER vessel - longitude AS east
        FROM clean_tracks
        WINDOW vessel AS (PARTITION BY mmsi ORDER BY ts)
    )
)
