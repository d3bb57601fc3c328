SELECT user_id, session_id, "timestamp", (
    45 + if(net_result > 0, -15, 10) - if(session_length_minutes > 45, 10, 0) + if(session_length_minutes < 15, 10, 0)
    - if(bonus_used = 1, 5, 0) - if(games_played > 10, 10, 0)
) / 100 AS churn_probability
FROM $first_sessions
WHERE churn_probability > 0.5
