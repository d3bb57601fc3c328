SELECT user_id, total_sessions AS sessions, session_id AS first_session_id, "timestamp" AS first_session_time, churn
FROM $first_sessions
