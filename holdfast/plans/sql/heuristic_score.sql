WITH forms AS (
    SELECT DISTINCT request_id, 45 + if(first_session_won = 1, -15, 10)
        - if(first_session_length > 45, 10, 0) + if(first_session_length < 15, 10, 0)
        - if(first_session_bonus_used = 1, 5, 0) - if(first_session_games_played > 10, 10, 0) AS points
    FROM what_if_requests
)
SELECT request_id, least(greatest(points, 5), 95) / 100 AS churn_probability,
    CASE WHEN points >= 70 THEN 'Critical' WHEN points >= 50 THEN 'High' WHEN points >= 30 THEN 'Medium' ELSE 'Low' END
        AS risk_category
FROM forms
