SELECT user_id,
    max("timestamp") FILTER (session_no = 1) AS first_session_time,
    min("timestamp") FILTER (session_no > 1 AND deposit_amount > 0) AS first_redeposit_time,
    CASE WHEN first_redeposit_time <= first_session_time + INTERVAL 720 HOURS THEN 0 ELSE 1 END AS churn_30d
FROM $numbered_sessions
GROUP BY user_id
