WITH cases AS (
    SELECT case_outcome AS outcome, min(best_score) AS best_score
    FROM incident_cases JOIN incident_matches USING (incident_id) GROUP BY case_id, case_outcome
)
SELECT score_below::DOUBLE AS score_below,
    count(*) FILTER (best_score < score_below) AS n_alerted,
    count(*) FILTER (best_score < score_below AND outcome = 'collision') AS n_collisions_alerted,
    count(*) FILTER (outcome = 'collision') AS n_collisions,
    n_collisions_alerted / nullif(n_alerted, 0) AS alert_precision,
    n_collisions_alerted / nullif(n_collisions, 0) AS alert_recall
FROM range(-50, 151, 10) AS limits (score_below)
LEFT JOIN cases ON outcome IN ('collision', 'near_miss', 'routine')
GROUP BY limits.score_below
