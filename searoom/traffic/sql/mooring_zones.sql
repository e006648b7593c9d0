WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(latitude / 0.005)::BIGINT AS lat_bin, floor(longitude / 0.005)::BIGINT AS lon_bin,
        count(DISTINCT mmsi) AS n_vessels
    FROM stationary_reports GROUP BY ALL HAVING n_vessels >= 2
), reached AS (
    SELECT *, lat_bin AS other_lat, lon_bin AS other_lon FROM dense
    UNION
    SELECT r.lat_bin, r.lon_bin, r.n_vessels, d.lat_bin, d.lon_bin
    FROM reached AS r JOIN dense AS d ON abs(d.lat_bin - other_lat) <= 1 AND abs(d.lon_bin - other_lon) <= 1
)
SELECT lat_bin, lon_bin, n_vessels, min(other_lat) AS zone_lat_bin,
    first(other_lon ORDER BY other_lat, other_lon) AS zone_lon_bin, count(*) AS zone_cells
FROM reached
GROUP BY ALL
