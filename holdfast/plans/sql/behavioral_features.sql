SELECT user_id, count(*) AS total_sessions,
    coalesce(sum(session_length_minutes), 0) AS total_time_played, avg(session_length_minutes) AS avg_session_length,
    stddev_samp(session_length_minutes) AS std_session_length,
    max(session_length_minutes) AS max_session_length, min(session_length_minutes) AS min_session_length,
    coalesce(sum(games_played), 0)::BIGINT AS total_games_played, avg(games_played) AS avg_games_per_session,
    stddev_samp(games_played) AS std_games_per_session, max(games_played) AS max_games_per_session,
    avg(previous_session_gap_hours) AS avg_session_gap_hours,
    stddev_samp(previous_session_gap_hours) AS std_session_gap_hours,
    max(previous_session_gap_hours) AS max_session_gap_hours, min(previous_session_gap_hours) AS min_session_gap_hours,
    any_value(top_hour) AS preferred_hour, any_value(top_day) AS preferred_day,
    avg(is_weekend) AS weekend_ratio, avg(is_holiday) AS holiday_ratio,
    count(DISTINCT game_type) AS game_type_diversity, count(DISTINCT device_type) AS device_diversity,
    coalesce(sum(bonus_used), 0)::BIGINT AS total_bonuses_used, avg(bonus_used) AS bonus_usage_rate,
    1 + (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 86400000000 AS active_days,
    count(*) / active_days AS sessions_per_day
FROM $numbered_sessions LEFT JOIN $favourites USING (user_id)
GROUP BY user_id
