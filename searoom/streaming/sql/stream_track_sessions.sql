SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_reports, last(sog ORDER BY ts, sog) AS last_sog,
    last_sog >= 2 AS ended_under_way
FROM (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY mmsi ORDER BY ts) AS spell
    FROM (SELECT *, t - lag(t) OVER (PARTITION BY mmsi ORDER BY ts) AS gap
        FROM timely_reports WHERE sog BETWEEN 0 AND 60)
)
GROUP BY mmsi, spell
