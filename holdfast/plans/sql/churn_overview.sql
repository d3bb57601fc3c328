SELECT count(*) AS users, count(*) FILTER (churn = 1) AS churned, count(*) FILTER (churn = 0) AS retained,
    avg(churn) AS churn_rate, 1 - avg(churn) AS retention_rate
FROM $first_sessions
