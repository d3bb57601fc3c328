WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" NULLS LAST, file_name, line_no) AS record_no
    FROM $load_sessions WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS sessions,
    max(session_id) FILTER (record_no = 1) AS first_session_id,
    max("timestamp") FILTER (record_no = 1) AS first_session_time,
    1 - max(if(record_no > 1 AND deposit_amount > 0, 1, 0)) AS churn
FROM records
GROUP BY user_id
