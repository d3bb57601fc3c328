SELECT vip_tier, tier_no, nullif(count(user_id), 0) AS users, avg(churn) AS churn_rate,
    1 - avg(churn) AS retention_rate,
    avg(bet_amount) AS avg_bet, avg(session_length_minutes) AS avg_session_length
FROM (VALUES ('bronze', 1), ('silver', 2), ('gold', 3), ('platinum', 4), ('diamond', 5)) AS tiers (vip_tier, tier_no)
LEFT JOIN $first_sessions USING (vip_tier)
GROUP BY ALL
