SELECT campaign_type, count(*) AS users, count(*) FILTER (churn = 1) AS churned,
    count(*) FILTER (churn = 0) AS retained,
    avg(churn) AS churn_rate, 1 - avg(churn) AS retention_rate,
    100 * churn_rate AS churn_pct, 100 * retention_rate AS retention_pct
FROM $first_sessions
WHERE campaign_type IS NOT NULL
GROUP BY campaign_type
