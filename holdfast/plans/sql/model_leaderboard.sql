WITH ranked AS (
    SELECT model_name, tp + tn + fp + fn AS users, roc_auc,
        (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name))::INTEGER AS auc_rank,
        starts_with(model_name, 'baseline') AS is_baseline
    FROM $confusion_counts
)
SELECT *, auc_rank IS NOT DISTINCT FROM (SELECT min(auc_rank)
    FROM ranked WHERE NOT is_baseline AND roc_auc > 0) AS is_best
FROM ranked
