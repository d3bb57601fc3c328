WITH days AS (SELECT *, (row_number() OVER (ORDER BY date) - 1)::INTEGER AS day_index FROM $track_daily_sessions)
SELECT *,
    nullif(regr_slope(sessions, day_index) OVER (), 'NaN') AS slope,
    nullif(regr_intercept(sessions, day_index) OVER (), 'NaN') AS intercept,
    intercept + slope * day_index AS fitted
FROM days
