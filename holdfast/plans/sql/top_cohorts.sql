SELECT 'campaign' AS dimension, (row_number() OVER (ORDER BY churn_rate, campaign_type))::INTEGER AS place,
    campaign_type AS cohort, users, churn_rate
FROM $churn_by_campaign QUALIFY place <= 3
UNION ALL
SELECT 'country', (row_number() OVER (ORDER BY users DESC, country))::INTEGER AS place, country, users, churn_rate
FROM $churn_by_country QUALIFY place <= 3
