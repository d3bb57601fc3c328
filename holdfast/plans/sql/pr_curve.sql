WITH points AS (
    SELECT model_name, point_no, threshold, tp / (tp + fp) AS precision, tp / nullif(positives, 0) AS recall,
        positives / (positives + negatives) AS prevalence
    FROM $score_ladder
)
SELECT * FROM points
UNION ALL SELECT model_name, 0, NULL, 1, 0, prevalence FROM points WHERE point_no = 1
