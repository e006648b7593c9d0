WITH partners AS (
    SELECT mmsi, partner, count(*) AS n, sum(duration_seconds) AS spent, min(min_distance_m) AS nearest
    FROM (SELECT *, unnest([mmsi_1, mmsi_2]) AS mmsi, unnest([mmsi_2, mmsi_1]) AS partner FROM encounter_episodes)
    GROUP BY ALL
)
SELECT mmsi, moving_minutes, coalesce(sum(n), 0)::BIGINT AS n_episodes, count(partner) AS n_partners,
    coalesce(sum(spent), 0)::BIGINT AS close_seconds, min(nearest) AS min_distance_m,
    first(partner ORDER BY n DESC, partner) AS top_partner, best_score
FROM (
    SELECT mmsi, count(DISTINCT t // 60) AS moving_minutes FROM clean_tracks
    WHERE ts::DATE BETWEEN '2021-12-01' AND '2021-12-31' GROUP BY mmsi
)
LEFT JOIN partners USING (mmsi)
LEFT JOIN (
    SELECT mmsi, min(score) AS best_score
        FROM (SELECT score, unnest([mmsi_1, mmsi_2]) AS mmsi FROM encounter_scores) GROUP BY mmsi
) USING (mmsi)
GROUP BY ALL
