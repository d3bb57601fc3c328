SELECT model_name, user_id, campaign, clv, cost, probability * 0.25 * clv - cost AS expected_value,
    100 * expected_value / cost AS roi_pct, expected_value > 0 AS worth_intervening
FROM $valued_scores JOIN $campaign_offers USING (model_name)
