SELECT user_id, churn_probability, risk_category, churn_probability > 0.5 AS alert FROM $score_users
