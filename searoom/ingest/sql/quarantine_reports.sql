SELECT source_file, verdict, count(*) AS n_rows, count(DISTINCT mmsi) AS n_vessels
FROM judged_reports
GROUP BY ALL
