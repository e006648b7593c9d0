WITH heard AS (SELECT mmsi, count(DISTINCT ts) AS n FROM dedup_positions GROUP BY mmsi)
SELECT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, count(DISTINCT ts) AS n_twin_seconds, min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(DISTINCT ts) / min(least(heard_a.n, heard_b.n)) AS twin_share
FROM dedup_positions AS a JOIN dedup_positions AS b USING (ts)
JOIN heard AS heard_a ON heard_a.mmsi = a.mmsi
JOIN heard AS heard_b ON heard_b.mmsi = b.mmsi
WHERE a.mmsi < b.mmsi AND abs(a.latitude - b.latitude) < 0.000001 AND abs(a.longitude - b.longitude) < 0.000001
    AND abs(a.sog - b.sog) < 0.01
GROUP BY ALL
