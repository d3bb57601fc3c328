SELECT model_name, user_id, probability AS churn_probability, risk_category,
    first_session_vip_tier_encoded AS vip_level, first_session_length AS session_length
FROM $valued_scores JOIN stored_features USING (user_id)
WHERE probability >= 0.5 AND isfinite(vip_level) AND vip_level >= 2 AND isfinite(session_length)
    AND session_length >= 15
