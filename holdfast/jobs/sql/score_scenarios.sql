WITH forms AS (
    SELECT DISTINCT *, sin(2 * pi() * first_session_hour / 24) AS first_session_hour_sin,
        cos(2 * pi() * first_session_hour / 24) AS first_session_hour_cos
    FROM what_if_requests
),
answers AS (
    UNPIVOT (SELECT request_id, COLUMNS('^first_')::DOUBLE FROM forms)
        ON COLUMNS('^first_') INTO NAME feature VALUE answer
),
template AS (SELECT feature, input FROM $feature_cells WHERE user_id = (SELECT min(user_id) FROM stored_features)),
terms AS (
    SELECT request_id, vip_tier, campaign_type, unnest((SELECT list(linear_model) FROM linear_model), recursive := true)
    FROM forms
)
SELECT request_id,
    1 / (1 + exp(-sum(if(feature = 'intercept', weight, weight * (coalesce(answer, input, 0) - center) / spread))))
        AS churn_probability,
    CASE WHEN churn_probability >= 0.7 THEN 'Critical' WHEN churn_probability >= 0.5 THEN 'High'
        WHEN churn_probability >= 0.3 THEN 'Medium' ELSE 'Low' END AS risk_category,
    (CASE vip_tier WHEN 'silver' THEN 1750 WHEN 'gold' THEN 4000 WHEN 'platinum' THEN 8000 WHEN 'diamond' THEN 15250
        ELSE 750 END)::DOUBLE AS clv,
    (CASE campaign_type WHEN 'email' THEN 25 WHEN 'phone' THEN 137.5 WHEN 'vip_manager' THEN 375
        ELSE 100 END)::DOUBLE AS cost,
    churn_probability * 0.25 * clv - cost AS expected_value, 100 * expected_value / cost AS roi_pct,
    expected_value > 0 AS worth_intervening
FROM terms LEFT JOIN answers USING (request_id, feature) LEFT JOIN template USING (feature)
GROUP BY request_id, vip_tier, campaign_type
