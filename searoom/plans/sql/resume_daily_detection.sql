SELECT event_date, count(mmsi_1) AS n_pairs,
    count(DISTINCT (mmsi_1, mmsi_2)) FILTER (mmsi_1 IS NOT NULL) AS n_vessel_pairs,
    min(distance_m) AS min_distance_m, avg(distance_m) AS avg_distance_m
FROM (SELECT DATE '2021-12-01' + range::INTEGER AS event_date FROM range(31))
LEFT JOIN detect_close_pairs USING (event_date)
GROUP BY ALL
