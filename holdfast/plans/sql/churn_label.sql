SELECT user_id, churn FROM $first_sessions
