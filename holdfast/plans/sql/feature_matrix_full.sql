SELECT * EXCLUDE (churn), churn
FROM $feature_matrix
JOIN $behavioral_features USING (user_id)
JOIN $financial_features USING (user_id)
JOIN $engagement_features USING (user_id)
JOIN $trend_features USING (user_id)
