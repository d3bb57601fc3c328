WITH levels (risk_level, campaign, cost, success_rate) AS (
    VALUES ('early_intervention', 'email', 25e0, 0.275e0), ('high_risk', 'bonus', 100e0, 0.20e0),
        ('critical', 'vip_manager', 375e0, 0.15e0)
),
users AS (
    SELECT *, probability * success_rate * clv - cost AS gain
    FROM $valued_scores JOIN levels ON risk_level = CASE
        WHEN probability > 0.8 THEN 'critical' WHEN probability >= 0.6 THEN 'high_risk'
        WHEN probability >= 0.3 THEN 'early_intervention' END
)
SELECT model_name, risk_level, campaign, count(*) AS users, count(*) FILTER (gain > 0) AS users_contacted,
    coalesce(sum(cost) FILTER (gain > 0), 0) AS total_cost,
    coalesce(sum(gain) FILTER (gain > 0), 0) AS expected_net_value
FROM users
GROUP BY ALL
