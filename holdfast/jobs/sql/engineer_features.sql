SELECT * EXCLUDE (
        first_session_game_type, first_session_device, first_session_country, first_session_payment_method,
        first_session_vip_tier, first_session_campaign
    ),
    coalesce(list_position(['bronze', 'silver', 'gold', 'platinum', 'diamond'], first_session_vip_tier), 0)
        AS first_session_vip_tier_encoded,
    nullif(first_session_device, min(first_session_device) OVER ()) AS device_flag,
    nullif(first_session_game_type, min(first_session_game_type) OVER ()) AS game_type_flag,
    nullif(first_session_campaign, min(first_session_campaign) OVER ()) AS campaign_flag,
    avg(churn) OVER (PARTITION BY first_session_country) AS first_session_country_encoded,
    avg(churn) OVER (PARTITION BY first_session_payment_method) AS first_session_payment_method_encoded,
    sin(2 * pi() * first_session_hour / 24) AS first_session_hour_sin,
    cos(2 * pi() * first_session_hour / 24) AS first_session_hour_cos,
    sin(2 * pi() * first_session_day_of_week / 7) AS first_session_dow_sin,
    cos(2 * pi() * first_session_day_of_week / 7) AS first_session_dow_cos
FROM $impute_missing_values JOIN $churn_label USING (user_id)
