-- Every retention campaign, with its cost per user, for every model.
SELECT model_name,
    unnest(['email', 'bonus', 'phone', 'vip_manager']) AS campaign,
    unnest([25, 100, 137.5, 375]::DOUBLE[]) AS cost
FROM (SELECT DISTINCT model_name FROM model_scores)
