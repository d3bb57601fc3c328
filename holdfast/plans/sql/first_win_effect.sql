WITH results AS (
    SELECT if(net_result > 0, 'won', 'lost') AS first_result, count(*) AS users,
        count(*) FILTER (churn = 1) AS churned, count(*) FILTER (churn = 0) AS retained,
        avg(churn) AS churn_rate, 1 - avg(churn) AS retention_rate
    FROM $first_sessions GROUP BY first_result
)
SELECT *, 100 - 100 * (SELECT churn_rate FROM results WHERE first_result = 'won')
    / (SELECT nullif(churn_rate, 0) FROM results WHERE first_result = 'lost') AS churn_reduction_pct
FROM results
