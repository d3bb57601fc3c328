SELECT model_name, count(*) FILTER (probability >= 0.5) AS high_risk_users, high_risk_users * 500e0 AS value_at_risk,
    high_risk_users // 4 AS users_saved, high_risk_users * 250e0 AS value_saved
FROM $scores
GROUP BY model_name
