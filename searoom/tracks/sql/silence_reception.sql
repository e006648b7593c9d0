WITH gaps AS (
    SELECT *, floor(epoch(start_ts) / 300)::BIGINT AS start_slot, floor(epoch(end_ts) / 300)::BIGINT AS end_slot
    FROM reporting_gaps
), heard AS (
    SELECT DISTINCT floor(latitude * 4) AS lat_bin, floor(longitude * 4) AS lon_bin, floor(t / 300) AS slot
    FROM located_reports
), counted AS (
    SELECT mmsi, start_ts, end_ts, distance_m, end_slot - start_slot - 1 AS n_slots, count(slot) AS n_slots_heard
    FROM gaps LEFT JOIN heard ON lat_bin = floor(start_latitude * 4) AND lon_bin = floor(start_longitude * 4)
        AND slot > start_slot AND slot < end_slot
    GROUP BY ALL
)
SELECT *,
    CASE WHEN n_slots_heard = 0 THEN 'none' WHEN 2 * n_slots_heard >= n_slots THEN 'good' ELSE 'patchy' END AS reception
FROM counted
