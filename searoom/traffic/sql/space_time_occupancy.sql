SELECT floor(t / 30)::BIGINT AS time_bin, floor(latitude / 0.005)::BIGINT AS lat_bin,
    floor(longitude / 0.005)::BIGINT AS lon_bin, count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels,
        max(sog) AS max_sog
FROM clean_tracks
GROUP BY ALL
HAVING n_vessels >= 2
