WITH based AS (
    SELECT *, 0::DOUBLE AS "none", row_number() OVER (
            ORDER BY round(score, 6), round(distance_m, 3), time_diff_seconds, mmsi_1, mmsi_2, collision_minute
        ) AS base_rank
    FROM encounter_scores JOIN encounter_penalties USING (mmsi_1, mmsi_2, collision_minute)
), variants AS (
    SELECT *, score - points * if(left_out IN ('long_close_penalty', 'movement_balance_penalty'), 0.2, 1)
        AS variant_score
    FROM (UNPIVOT based ON COLUMNS('_penalty$|^none$') INTO NAME left_out VALUE points)
)
SELECT left_out, (row_number() OVER (
        PARTITION BY left_out
        ORDER BY round(variant_score, 6), round(distance_m, 3), time_diff_seconds, mmsi_1, mmsi_2, collision_minute
    ))::INTEGER AS variant_rank, mmsi_1, mmsi_2, collision_minute, variant_score, base_rank
FROM variants
QUALIFY variant_rank <= 10
