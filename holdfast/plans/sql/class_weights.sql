SELECT target AS churn, count(*) AS users, (SELECT count(*) FROM stored_features) / (2 * count(*)) AS weight
FROM stored_features
GROUP BY target
