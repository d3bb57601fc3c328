SELECT user_id, count(*) AS total_sessions, min("timestamp") AS first_session, max("timestamp") AS last_session,
    coalesce(sum(bet_amount), 0) AS total_bet, avg(bet_amount) AS avg_bet, max(bet_amount) AS max_bet,
    coalesce(sum(win_amount), 0) AS total_win, avg(win_amount) AS avg_win,
    coalesce(sum(net_result), 0) AS total_net_result, avg(net_result) AS avg_net_result,
    coalesce(sum(deposit_amount), 0) AS total_deposits, coalesce(sum(withdrawal_amount), 0) AS total_withdrawals,
    coalesce(sum(session_length_minutes), 0) AS total_time_played, avg(session_length_minutes) AS avg_session_length,
    coalesce(sum(games_played), 0)::BIGINT AS total_games, avg(games_played) AS avg_games_per_session,
    arg_max(account_age_days, session_no) AS account_age_days,
    arg_max(vip_tier, session_no) AS vip_tier,
    arg_min(country, session_no) AS country,
    any_value(top_device) AS primary_device,
    1 - max(CASE WHEN session_no > 1 AND deposit_amount > 0 THEN 1 ELSE 0 END) AS churn
FROM $numbered_sessions LEFT JOIN $favourites USING (user_id)
GROUP BY user_id
