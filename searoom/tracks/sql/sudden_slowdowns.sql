SELECT mmsi, minute_start, round(earlier, 9) AS avg_sog_before, round(later, 9) AS avg_sog_after,
    round(earlier - later, 9) AS sog_drop, round(later / earlier, 9) AS sog_ratio
FROM (
    SELECT m.mmsi, m.minute_start, avg(r.sog) FILTER (r.t < m.t) AS earlier, avg(r.sog) FILTER (r.t > m.t) AS later
    FROM (
        SELECT DISTINCT mmsi, date_trunc('minute', ts) AS minute_start, floor(t / 60)::BIGINT * 60 AS t
            FROM moving_reports
    ) AS m
    JOIN moving_reports AS r ON r.mmsi = m.mmsi AND r.t BETWEEN m.t - 600 AND m.t + 600
    GROUP BY ALL
)
WHERE sog_drop >= 4 AND sog_ratio <= 0.55
