SELECT model_name, metric, if(value > 0, threshold_pct, 50) / 100 AS threshold, greatest(value, 0) AS score
FROM $threshold_grid UNPIVOT (value FOR metric IN (f1, f2, youden))
QUALIFY row_number() OVER (PARTITION BY model_name, metric ORDER BY value DESC, threshold_pct) = 1
