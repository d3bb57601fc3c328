WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (
        user_id, session_id, "timestamp", date,
        game_type, sport_type, country, device_type, payment_method, vip_tier, campaign_type
    ))::DOUBLE
    FROM $clean_sessions
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
