SELECT user_id,
    hour AS first_session_hour,
    day_of_week AS first_session_day_of_week,
    is_weekend AS first_session_weekend,
    is_holiday AS first_session_holiday,
    game_type AS first_session_game_type,
    if(game_type = 'sports_betting', 1, 0) AS first_session_is_sports,
    device_type AS first_session_device,
    country AS first_session_country,
    payment_method AS first_session_payment_method,
    account_age_days AS first_session_account_age,
    vip_tier AS first_session_vip_tier,
    user_age AS first_session_user_age,
    campaign_type AS first_session_campaign,
    bonus_used AS first_session_bonus_used,
    bet_amount AS first_session_bet_amount,
    win_amount AS first_session_win_amount,
    net_result AS first_session_net_result,
    if(net_result > 0, 1, 0) AS first_session_won,
    session_length_minutes AS first_session_length,
    games_played AS first_session_games_played,
    if(deposit_amount > 0, 1, 0) AS first_session_deposited,
    coalesce(deposit_amount, 0) AS first_session_deposit_amount,
    if(withdrawal_amount > 0, 1, 0) AS first_session_withdrew,
    churn
FROM $first_sessions
