SELECT user_id,
    if(country IS NULL, avg(churn) OVER (), avg(churn) OVER (PARTITION BY country)) AS first_session_country_encoded,
    if(payment_method IS NULL, avg(churn) OVER (), avg(churn) OVER (PARTITION BY payment_method))
        AS first_session_payment_method_encoded,
    coalesce(list_position(['bronze', 'silver', 'gold', 'platinum', 'diamond'], vip_tier), 0)
        AS first_session_vip_tier_encoded
FROM $first_sessions
