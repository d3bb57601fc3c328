WITH terms AS (
    SELECT user_id, target, unnest((SELECT list(linear_model) FROM linear_model), recursive := true)
    FROM stored_features
)
SELECT user_id, if(target = 1, 'Churned', 'Retained') AS actual_outcome,
    1 / (1 + exp(-sum(if(feature = 'intercept', weight, weight * (coalesce(input, 0) - center) / spread))))
        AS churn_probability,
    1 - churn_probability AS retention_probability,
    CASE WHEN churn_probability >= 0.7 THEN 'Critical' WHEN churn_probability >= 0.5 THEN 'High'
        WHEN churn_probability >= 0.3 THEN 'Medium' ELSE 'Low' END AS risk_category
FROM terms LEFT JOIN $feature_cells USING (user_id, feature)
GROUP BY user_id, target
