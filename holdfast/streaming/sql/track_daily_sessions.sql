SELECT date, count(*) AS sessions FROM bet_sessions WHERE date IS NOT NULL GROUP BY date
