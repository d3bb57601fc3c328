WITH timed AS (SELECT day_of_week, hour, session_id
    FROM bet_sessions WHERE day_of_week IS NOT NULL AND hour IS NOT NULL),
grid AS (
    SELECT day_of_week, unnest((SELECT list(DISTINCT hour) FROM timed)) AS hour
    FROM (SELECT DISTINCT day_of_week FROM timed)
)
SELECT day_of_week, hour, count(session_id) AS sessions
FROM grid LEFT JOIN timed USING (day_of_week, hour)
GROUP BY ALL
