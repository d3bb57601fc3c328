-- Every user's most frequent value of five columns, as text; the smallest on ties.
WITH cells AS (
    UNPIVOT (
        SELECT user_id, game_type, device_type, payment_method,
            printf('%02d', hour) AS hour, printf('%02d', day_of_week) AS day_of_week
        FROM bet_sessions
    ) ON COLUMNS(* EXCLUDE (user_id)) INTO NAME name VALUE level
),
leaders AS (
    SELECT user_id, name, level FROM cells GROUP BY user_id, name, level
    QUALIFY row_number() OVER (PARTITION BY user_id, name ORDER BY count(*) DESC, level) = 1
)
SELECT user_id,
    max(level) FILTER (name = 'game_type') AS top_game,
    max(level) FILTER (name = 'device_type') AS top_device,
    max(level) FILTER (name = 'payment_method') AS top_payment,
    (max(level) FILTER (name = 'hour'))::INTEGER AS top_hour,
    (max(level) FILTER (name = 'day_of_week'))::INTEGER AS top_day
FROM leaders
GROUP BY user_id
