SELECT event_date, n_rows, coalesce(n_located, 0) AS n_located, coalesce(n_moving, 0) AS n_moving,
    coalesce(n_distinct, 0) AS n_distinct, coalesce(n_kept, 0) AS n_kept, coalesce(n_vessels, 0) AS n_vessels,
    min_time_bin, max_time_bin
FROM (SELECT ts::DATE AS event_date, count(*) AS n_rows FROM feed_reports WHERE ts IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT ts::DATE AS event_date, count(*) AS n_located FROM located_reports GROUP BY 1) USING (event_date)
LEFT JOIN (SELECT ts::DATE AS event_date, count(*) AS n_moving FROM moving_reports GROUP BY 1) USING (event_date)
LEFT JOIN (SELECT ts::DATE AS event_date, count(*) AS n_distinct FROM dedup_positions GROUP BY 1) USING (event_date)
LEFT JOIN (
    SELECT ts::DATE AS event_date, count(*) AS n_kept, count(DISTINCT mmsi) AS n_vessels,
        floor(min(t) / 30)::BIGINT AS min_time_bin, floor(max(t) / 30)::BIGINT AS max_time_bin
    FROM clean_tracks GROUP BY 1
) USING (event_date)
