WITH sessions AS (
    SELECT *, session_no <= total_sessions // 2 AS is_early,
        count(previous_session_gap_hours) OVER (PARTITION BY user_id ORDER BY session_no) AS gap_no
    FROM $numbered_sessions
),
users AS (
    SELECT user_id, count(*) AS n,
        if(count(bet_amount) = n, regr_slope(bet_amount, session_no), 0) AS bet_slope,
        if(count(session_length_minutes) = n, regr_slope(session_length_minutes, session_no), 0) AS length_slope,
        if(count(games_played) = n, regr_slope(games_played, session_no), 0) AS games_slope,
        avg(bet_amount) FILTER (is_early) AS early_bet, avg(bet_amount) FILTER (NOT is_early) AS late_bet,
        avg(session_length_minutes) FILTER (is_early) AS early_length,
        avg(session_length_minutes) FILTER (NOT is_early) AS late_length,
        if(max(gap_no) >= 2, regr_slope(previous_session_gap_hours, gap_no), 0) AS session_gap_trend
    FROM sessions GROUP BY user_id
)
SELECT user_id,
    if(n < 3, 0, bet_slope) AS bet_amount_trend,
    if(n < 3, 0, length_slope) AS session_length_trend,
    if(n < 3, 0, games_slope) AS games_played_trend,
    CASE WHEN n < 3 THEN 0 WHEN early_bet = 0 THEN 1 ELSE coalesce(late_bet / early_bet, 0) END AS bet_amount_decay,
    CASE WHEN n < 3 THEN 0 WHEN early_length = 0 THEN 1 ELSE coalesce(late_length / early_length, 0) END
        AS session_length_decay,
    session_gap_trend
FROM users
