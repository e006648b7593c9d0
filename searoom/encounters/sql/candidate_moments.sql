-- Each candidate once for both of its vessels, with its time as epoch seconds.
SELECT mmsi_1, mmsi_2, collision_minute, unnest([mmsi_1, mmsi_2]) AS mmsi, epoch(collision_ts)::BIGINT AS moment
FROM encounter_candidates
