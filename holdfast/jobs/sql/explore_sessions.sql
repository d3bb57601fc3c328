WITH results AS $first_win_effect, leaders AS $top_cohorts
SELECT (SELECT count(*) FROM bet_sessions) AS sessions, users,
    (SELECT count(*) FROM bet_sessions) / nullif(users, 0) AS sessions_per_user,
    (SELECT min(date) FROM bet_sessions) AS first_date, (SELECT max(date) FROM bet_sessions) AS last_date,
    churned, retained, churn_rate, retention_rate,
    (SELECT churn_rate FROM results WHERE first_result = 'won') AS won_churn_rate,
    (SELECT churn_rate FROM results WHERE first_result = 'lost') AS lost_churn_rate,
    (SELECT max(churn_reduction_pct) FROM results) AS churn_reduction_pct,
    (SELECT cohort FROM leaders WHERE dimension = 'campaign' AND place = 1) AS best_campaign,
    (SELECT cohort FROM leaders WHERE dimension = 'country' AND place = 1) AS top_country
FROM $churn_overview
