SELECT CASE is_weekend WHEN 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type, count(*) AS sessions,
    avg(bet_amount) AS avg_bet, avg(session_length_minutes) AS avg_session_length, avg(games_played) AS avg_games
FROM $clean_sessions
WHERE is_weekend IS NOT NULL
GROUP BY ALL
