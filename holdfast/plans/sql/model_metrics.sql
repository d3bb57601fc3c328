WITH areas AS (
    SELECT model_name, sum(gain / greatest(positives, 1) * tp / (tp + fp)) AS pr_auc FROM $score_ladder GROUP BY ALL
)
SELECT model_name, tn, fp, fn, tp, (tp + tn) / (tp + tn + fp + fn) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fn + fp, 1) AS f1, 5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2,
    roc_auc, pr_auc, brier,
    tp + fp AS users_targeted, 100e0 * users_targeted AS total_cost, 0.25e0 * tp AS users_saved,
    1000 * users_saved AS value_saved, value_saved - total_cost AS net_value,
    if(total_cost = 0, 0, 100 * net_value / total_cost) AS roi_pct
FROM $confusion_counts JOIN areas USING (model_name)
