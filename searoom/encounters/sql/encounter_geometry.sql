WITH runs AS (
    SELECT mmsi_1, mmsi_2, collision_minute, mmsi, arg_min(latitude, t) AS lat_a, arg_min(longitude, t) AS lon_a,
        arg_max(latitude, t) AS lat_b, arg_max(longitude, t) AS lon_b
    FROM candidate_moments JOIN clean_tracks USING (mmsi)
    WHERE moment - t BETWEEN 0 AND 300
    GROUP BY ALL
), courses AS (
    SELECT *, degrees(atan2(
            sin(radians(lon_b - lon_a)) * cos(radians(lat_b)),
            cos(radians(lat_a)) * sin(radians(lat_b))
                - sin(radians(lat_a)) * cos(radians(lat_b)) * cos(radians(lon_b - lon_a))
        )) AS course
    FROM runs WHERE haversine_m(lat_a, lon_a, lat_b, lon_b) >= 50
), angles AS (
    SELECT mmsi_1, mmsi_2, collision_minute, round(180 - abs(180 - (max(course) - min(course))), 3) AS course_angle
    FROM courses GROUP BY ALL HAVING count(*) = 2
)
SELECT mmsi_1, mmsi_2, collision_minute, course_angle,
    CASE WHEN course_angle IS NULL THEN 'unknown' WHEN course_angle <= 22.5 THEN 'same_direction'
        WHEN course_angle >= 157.5 THEN 'head_on' ELSE 'crossing' END AS situation
FROM encounter_candidates LEFT JOIN angles USING (mmsi_1, mmsi_2, collision_minute)
