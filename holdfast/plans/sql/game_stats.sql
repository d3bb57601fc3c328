SELECT game_type, count(*) AS sessions, count(DISTINCT user_id) AS unique_users,
    avg(bet_amount) AS avg_bet, coalesce(sum(bet_amount), 0) AS total_bet,
    avg(net_result) AS avg_net_result, avg(session_length_minutes) AS avg_session_length,
    (row_number() OVER (ORDER BY count(*) DESC, game_type))::INTEGER AS busiest_rank
FROM $clean_sessions
WHERE game_type IS NOT NULL
GROUP BY game_type
