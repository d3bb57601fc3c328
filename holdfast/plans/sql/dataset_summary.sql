SELECT count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE bet_sessions))::INTEGER AS n_columns,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT session_id) AS n_sessions,
    min(date) AS first_date,
    max(date) AS last_date,
    (SELECT coalesce(sum(missing_count), 0) FROM $missing_profile)::BIGINT AS missing_cells,
    count(*) / nullif(count(DISTINCT user_id), 0) AS sessions_per_user
FROM bet_sessions
