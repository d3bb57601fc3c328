-- The scores with each user's risk band and lifetime value.
SELECT scores.*,
    CASE WHEN probability >= 0.7 THEN 'Critical' WHEN probability >= 0.5 THEN 'High'
        WHEN probability >= 0.3 THEN 'Medium' ELSE 'Low' END AS risk_category,
    (CASE first_session_vip_tier_encoded WHEN 2 THEN 1750 WHEN 3 THEN 4000 WHEN 4 THEN 8000 WHEN 5 THEN 15250
        ELSE 750 END)::DOUBLE AS clv
FROM $scores AS scores LEFT JOIN stored_features USING (user_id)
