WITH ladder AS $score_ladder,
points AS (
    SELECT * FROM ladder
    UNION ALL SELECT * REPLACE (0 AS point_no, NULL AS threshold, 0 AS tp, 0 AS fp) FROM ladder WHERE point_no = 1
)
SELECT model_name, point_no, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM points
