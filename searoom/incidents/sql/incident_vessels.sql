-- Each timed incident once for every distinct vessel that it names.
SELECT * FROM (
    SELECT *, epoch_us(event_ts) // 1000000 AS moment, unnest(list_distinct([mmsi_1, mmsi_2])) AS mmsi FROM incidents
)
WHERE event_ts IS NOT NULL AND mmsi IS NOT NULL
