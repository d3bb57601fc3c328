WITH bands AS (
    SELECT model_name, scored,
        unnest(['Critical', 'High', 'Medium', 'Low']) AS risk_category,
        unnest(['Personal outreach', 'Bonus offers', 'Email campaigns', 'Standard engagement']) AS recommended_action
    FROM (SELECT model_name, count(*) AS scored FROM $scores GROUP BY ALL)
)
SELECT model_name, risk_category, recommended_action, count(user_id) AS users, count(user_id) / max(scored) AS share
FROM bands LEFT JOIN $valued_scores USING (model_name, risk_category)
GROUP BY ALL
