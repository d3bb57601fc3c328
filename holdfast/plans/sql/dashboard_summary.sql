SELECT count(*) AS users, count(*) FILTER (target = 1) AS churned, count(*) FILTER (target = 0) AS retained,
    avg(target) AS churn_rate, avg(1 - target) AS retention_rate,
    count(*) FILTER (first_session_won = 1) AS won_users,
    avg(1 - target) FILTER (first_session_won = 1) AS won_retention_rate,
    count(*) FILTER (first_session_won = 0) AS lost_users,
    avg(1 - target) FILTER (first_session_won = 0) AS lost_retention_rate
FROM stored_features
