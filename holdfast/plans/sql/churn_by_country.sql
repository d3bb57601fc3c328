SELECT country, count(*) AS users, avg(churn) AS churn_rate, 1 - avg(churn) AS retention_rate,
    avg(bet_amount) AS avg_bet, avg(net_result) AS avg_net_result
FROM $first_sessions
WHERE country IS NOT NULL
GROUP BY country
