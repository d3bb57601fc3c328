SELECT column_name, level, count(*) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    count(*) OVER (PARTITION BY column_name) AS distinct_levels
FROM bet_sessions UNPIVOT (
    level FOR column_name IN (game_type, sport_type, country, device_type, payment_method, vip_tier, campaign_type)
)
GROUP BY column_name, level
