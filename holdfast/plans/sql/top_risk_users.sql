SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY probability DESC,
    user_id))::INTEGER AS risk_rank,
    user_id, CASE actual WHEN 1 THEN 'Churned' WHEN 0 THEN 'Retained' END AS actual_outcome,
    probability AS churn_probability, 1 - probability AS retention_probability, risk_category
FROM $valued_scores
WHERE probability >= 0.5
QUALIFY risk_rank <= 100
