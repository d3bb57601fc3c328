SELECT user_id,
    coalesce(any_value(top_game), 'unknown') AS favorite_game_type,
    coalesce(any_value(top_device), 'unknown') AS primary_device,
    coalesce(any_value(top_payment), 'unknown') AS primary_payment_method,
    count(*) FILTER (device_type = 'mobile') / count(*) AS mobile_ratio,
    count(*) FILTER (hour NOT BETWEEN 7 AND 21) / count(*) AS night_owl_ratio,
    count(*) FILTER (game_type = 'sports_betting') / count(*) AS sports_betting_ratio,
    (count(*) FILTER (payment_method = 'crypto') > 0)::INTEGER AS uses_crypto,
    count(DISTINCT payment_method) AS payment_method_diversity,
    count(DISTINCT campaign_type) AS campaign_diversity
FROM $numbered_sessions LEFT JOIN $favourites USING (user_id)
GROUP BY user_id
