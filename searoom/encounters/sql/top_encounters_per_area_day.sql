WITH placed AS (
    SELECT *, collision_ts::DATE AS event_date, row_number() OVER (
            ORDER BY round(score, 6), round(distance_m, 3), time_diff_seconds, mmsi_1, mmsi_2, collision_minute
        ) AS place
    FROM encounter_scores
), per_pair AS (
    SELECT * FROM placed
    JOIN watch_areas ON haversine_m(collision_latitude, collision_longitude, center_latitude,
        center_longitude) <= radius_m
    QUALIFY place = min(place) OVER (PARTITION BY area_id, event_date, mmsi_1, mmsi_2)
)
SELECT area_id, event_date, (row_number() OVER (PARTITION BY area_id, event_date ORDER BY place))::INTEGER AS day_rank,
    mmsi_1, mmsi_2, collision_minute, distance_m, score
FROM per_pair
QUALIFY day_rank <= 3
