WITH users AS (
    SELECT churn_probability AS probability, risk_category, actual_outcome = 'Churned' AS churned FROM $score_users
), plans (plan_name, metric, bands, campaign, cost, success_rate, customer_value) AS (
    VALUES ('standard', 'f2', ['Critical', 'High'], 'bonus', 100, 0.25, 1000),
        ('early', 'f1', ['High', 'Medium'], 'email', 25, 0.275, 750),
        ('premium', 'youden', ['Critical', 'High'], 'vip_manager', 375, 0.15, 4000)
), grid AS (
    SELECT threshold_pct,
        count(*) FILTER (churned AND probability >= threshold_pct / 100) AS tp,
        count(*) FILTER (NOT churned AND probability >= threshold_pct / 100) AS fp,
        count(*) FILTER (churned) AS positives,
        count(*) FILTER (NOT churned) AS negatives
    FROM (SELECT *, unnest(range(10, 90)) AS threshold_pct FROM users)
    GROUP BY ALL
), tuned AS (
    SELECT plans.*,
        CASE metric
            WHEN 'f1' THEN 2 * tp / greatest(positives + tp + fp, 1)
            WHEN 'f2' THEN 5 * tp / greatest(4 * positives + tp + fp, 1)
            ELSE tp * greatest(negatives, 1) - fp * greatest(positives, 1)
        END AS merit,
        if(merit > 0, threshold_pct, 50) / 100 AS threshold
    FROM plans, grid
    QUALIFY row_number() OVER (PARTITION BY plan_name ORDER BY merit DESC, threshold_pct) = 1
)
SELECT plan_name, campaign, threshold,
    count(probability) AS users_targeted,
    count(*) FILTER (churned) AS true_churners,
    users_targeted * cost::DOUBLE AS total_cost,
    true_churners * success_rate::DOUBLE AS users_saved,
    users_saved * customer_value AS value_saved,
    value_saved - total_cost AS net_value,
    if(total_cost = 0, 0, 100 * net_value / total_cost) AS roi_pct
FROM tuned LEFT JOIN users ON list_contains(bands, risk_category) AND probability >= threshold
GROUP BY plan_name, campaign, threshold, cost, success_rate, customer_value
