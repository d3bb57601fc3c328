SELECT model_name, campaign, threshold, grid.tp + grid.fp AS users_targeted, grid.tp AS true_churners,
    grid.tp * 250 - users_targeted * cost AS net_value,
    if(users_targeted = 0, 0, 100 * net_value / (users_targeted * cost)) AS roi_pct,
    usual.tp * 250 - (usual.tp + usual.fp) * cost AS default_net_value
FROM $optimal_threshold AS best
JOIN $threshold_grid AS grid USING (model_name)
JOIN $confusion_counts AS usual USING (model_name)
JOIN $campaign_offers USING (model_name)
WHERE metric = 'f2' AND threshold = threshold_pct / 100
