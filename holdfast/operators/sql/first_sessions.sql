-- Every user's first session, with their session count and label.
SELECT *, 1 - max(CASE WHEN session_no > 1 AND deposit_amount > 0 THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id) AS churn
FROM $numbered_sessions
QUALIFY session_no = 1
