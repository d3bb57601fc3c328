SELECT user_id,
    coalesce(first_session_hour, 0) AS first_session_hour,
    coalesce(first_session_day_of_week, 0) AS first_session_day_of_week,
    coalesce(first_session_weekend, 0) AS first_session_weekend,
    coalesce(first_session_holiday, 0) AS first_session_holiday,
    coalesce(first_session_bet_amount, 0) AS first_session_bet_amount,
    coalesce(first_session_win_amount, 0) AS first_session_win_amount,
    coalesce(first_session_net_result, 0) AS first_session_net_result,
    coalesce(first_session_won, 0) AS first_session_won,
    coalesce(first_session_length, 0) AS first_session_length,
    coalesce(first_session_games_played, 0) AS first_session_games_played,
    coalesce(first_session_bonus_used, 0) AS first_session_bonus_used,
    coalesce(first_session_deposited, 0) AS first_session_deposited,
    coalesce(first_session_deposit_amount, 0) AS first_session_deposit_amount,
    coalesce(first_session_withdrew, 0) AS first_session_withdrew,
    coalesce(user_age, median(user_age) OVER (), 0) AS first_session_user_age,
    coalesce(list_position(['silver', 'gold', 'platinum', 'diamond'], vip_tier), 0) AS first_session_vip_tier_encoded,
    device_type AS device_flag, game_type AS game_type_flag, coalesce(campaign_type, 'none') AS campaign_flag,
    if(sport_type IS NULL, 0, 1) AS first_session_is_sports, churn
FROM $feature_matrix JOIN $first_sessions USING (user_id, churn)
