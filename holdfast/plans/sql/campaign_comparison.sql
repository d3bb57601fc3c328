SELECT model_name, campaign, cost AS cost_per_user, tp + fp AS users_targeted, tp AS true_churners, fp AS false_alarms,
    users_targeted * cost AS total_cost, 0.25e0 * tp AS users_saved, 1000 * users_saved AS value_saved,
    value_saved - total_cost AS net_value, if(total_cost = 0, 0, 100 * net_value / total_cost) AS roi_pct
FROM $confusion_counts JOIN $campaign_offers USING (model_name)
