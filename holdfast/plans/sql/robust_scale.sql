WITH finite AS (
    SELECT user_id, CASE WHEN isfinite(COLUMNS('^first_')) THEN COLUMNS('^first_') END FROM stored_features
)
SELECT user_id, (COLUMNS('^first_') - median(COLUMNS('^first_')) OVER ()) / coalesce(
    nullif(quantile_cont(COLUMNS('^first_'), 0.75) OVER () - quantile_cont(COLUMNS('^first_'), 0.25) OVER (), 0), 1
)
FROM finite
