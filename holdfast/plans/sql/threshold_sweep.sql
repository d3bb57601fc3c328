SELECT model_name, threshold_pct, tp, fp, fn,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall, f1, f2,
    row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold_pct) = 1 AS is_best_f1,
    row_number() OVER (PARTITION BY model_name ORDER BY f2 DESC, threshold_pct) = 1 AS is_best_f2
FROM $threshold_grid
WHERE list_contains(range(10, 90, 5), threshold_pct)
