-- Every user's sessions in order.
SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" NULLS LAST, session_id) AS session_no,
    count(*) OVER (PARTITION BY user_id) AS total_sessions
FROM $clean_sessions
WHERE user_id IS NOT NULL
