-- Each typed report with the first reason to reject it.
SELECT *, haversine_m(55.225, 14.245, latitude, longitude) AS from_center_m,
    CASE
        WHEN ts IS NULL THEN 'bad_time'
        WHEN ts < TIMESTAMP '2021-12-01' OR ts >= TIMESTAMP '2022-01-01' THEN 'outside_period'
        WHEN mmsi IS NULL THEN 'no_mmsi'
        WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE THEN 'bad_position'
        WHEN sog IS NULL THEN 'no_speed'
        WHEN sog < 0.5 THEN 'too_slow'
        WHEN sog > 60 THEN 'too_fast'
        WHEN from_center_m > 92600 THEN 'outside_region'
        ELSE 'kept'
    END AS verdict
FROM parse_reports
