WITH filings AS (
    SELECT incident_id, epoch_us(event_ts) // 1000000 AS t,
        if(outcome IN ('collision', 'near_miss', 'routine'), outcome, NULL) AS known,
        if(event_ts IS NOT NULL AND mmsi_1 <> mmsi_2, list_sort([mmsi_1, mmsi_2]), [incident_id::VARCHAR]) AS subject
    FROM incidents
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY subject ORDER BY t) AS case_no
    FROM (SELECT *, t - lag(t) OVER (PARTITION BY subject ORDER BY t) AS gap FROM filings)
)
SELECT incident_id, min(incident_id) OVER one_case AS case_id, count(*) OVER one_case AS n_filings,
    if(count(DISTINCT known) OVER one_case = 1, min(known) OVER one_case, NULL) AS case_outcome,
    count(DISTINCT known) OVER one_case > 1 AS is_disputed
FROM numbered
WINDOW one_case AS (PARTITION BY subject, case_no)
