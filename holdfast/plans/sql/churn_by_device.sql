SELECT device_type, count(*) AS users, avg(churn) AS churn_rate, 1 - avg(churn) AS retention_rate,
    avg(bet_amount) AS avg_bet, avg(session_length_minutes) AS avg_session_length
FROM $first_sessions
WHERE device_type IS NOT NULL
GROUP BY device_type
