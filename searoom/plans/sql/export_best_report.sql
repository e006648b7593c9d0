-- Numbers pass through their decimal text, so that what reads as a half is treated as one.
SELECT strftime(collision_ts, '%Y-%m-%d %H:%M:%S') AS collision_time,
    round(collision_latitude::TEXT::DECIMAL(38, 25), 6)::DOUBLE AS collision_latitude,
    round(collision_longitude::TEXT::DECIMAL(38, 25), 6)::DOUBLE AS collision_longitude,
    nullif(trim(vessel_name_1, ' '), '') AS vessel_name_1, mmsi_1,
    strftime(ts_1, '%Y-%m-%d %H:%M:%S') AS vessel_1_ais_time,
    round(latitude_1::TEXT::DECIMAL(38, 25), 6)::DOUBLE AS vessel_1_latitude,
    round(longitude_1::TEXT::DECIMAL(38, 25), 6)::DOUBLE AS vessel_1_longitude,
    round(sog_1::TEXT::DECIMAL(38, 25), 2)::DOUBLE AS vessel_1_speed_knots,
    nullif(trim(vessel_name_2, ' '), '') AS vessel_name_2, mmsi_2,
    strftime(ts_2, '%Y-%m-%d %H:%M:%S') AS vessel_2_ais_time,
    round(latitude_2::TEXT::DECIMAL(38, 25), 6)::DOUBLE AS vessel_2_latitude,
    round(longitude_2::TEXT::DECIMAL(38, 25), 6)::DOUBLE AS vessel_2_longitude,
    round(sog_2::TEXT::DECIMAL(38, 25), 2)::DOUBLE AS vessel_2_speed_knots,
    round(distance_m, 2) AS distance_between_vessels_m, time_diff_seconds,
    round(score::TEXT::DECIMAL(38, 25), 2)::DOUBLE AS collision_score
FROM rank_encounters
WHERE score_rank = 1
