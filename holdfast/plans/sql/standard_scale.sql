WITH filled AS (
    SELECT user_id, CASE WHEN isfinite(COLUMNS('^first_')) THEN COLUMNS('^first_') ELSE 0 END FROM stored_features
)
SELECT user_id,
    coalesce((COLUMNS('^first_') - avg(COLUMNS('^first_')) OVER ())
        / nullif(stddev_pop(COLUMNS('^first_')) OVER (), 0), 0)
FROM filled
