WITH measures AS (
    SELECT user_id, COLUMNS([
        'bet_amount', 'win_amount', 'net_result', 'session_length_minutes', 'games_played', 'account_age_days',
        'hour', 'day_of_week', 'is_weekend', 'is_holiday', 'churn'
    ])::DOUBLE
    FROM $first_sessions
),
cells AS (SELECT * FROM measures UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (user_id)))))
SELECT a.name AS variable_a, b.name AS variable_b, count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells a JOIN cells b USING (user_id)
GROUP BY ALL
