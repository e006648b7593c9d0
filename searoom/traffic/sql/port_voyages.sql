WITH stays AS (
    SELECT *, first_ts > max(last_ts) OVER (
        PARTITION BY mmsi ORDER BY first_ts, area_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens_call
    FROM area_visits SEMI JOIN port_areas USING (area_id) WHERE n_positions >= 4
), calls AS (
    SELECT mmsi, call_no, min(first_ts) AS first_ts, max(last_ts) AS last_ts,
        list(area_id ORDER BY n_positions DESC, area_id) AS areas
    FROM (SELECT *, count(*) FILTER (opens_call) OVER (PARTITION BY mmsi ORDER BY first_ts) AS call_no FROM stays)
    GROUP BY mmsi, call_no
)
SELECT mmsi, a.areas[1] AS from_area_id, a.last_ts AS departure_ts, b.areas[1] AS to_area_id, b.first_ts AS arrival_ts,
    date_diff('second', a.last_ts, b.first_ts) AS duration_seconds
FROM calls AS a JOIN calls AS b USING (mmsi)
WHERE b.call_no = a.call_no + 1 AND NOT list_has_any(a.areas, b.areas)
