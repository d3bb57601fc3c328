-- Per model: the confusion counts, the Brier score, and ROC-AUC by the rank-sum formula.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mid_rank
    FROM $predictions
)
SELECT model_name,
    count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
    count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
    count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
    count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
    avg((probability - actual) ** 2) AS brier,
    (sum(mid_rank * actual) - sum(actual) * (sum(actual) + 1) / 2) / nullif(sum(actual) * sum(1 - actual), 0) AS roc_auc
FROM ranked
GROUP BY model_name
