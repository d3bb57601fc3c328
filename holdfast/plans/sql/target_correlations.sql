SELECT feature, count(finite) AS n, nullif(corr(finite, churn), 'NaN') AS correlation,
    (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature))::INTEGER AS strength_rank,
    strength_rank <= 20 AS is_top_20
FROM $feature_cells
GROUP BY feature
