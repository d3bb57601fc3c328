SELECT segment, count(*) AS users, 100 * count(*) / sum(count(*)) OVER () AS users_pct,
    avg(churn) AS churn_rate, 1 - avg(churn) AS retention_rate,
    avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary
FROM $rfm_segments JOIN $churn_label USING (user_id)
GROUP BY segment
