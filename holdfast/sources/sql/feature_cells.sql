-- One row per saved user and feature. `finite` is null, and `input` is 0, for missing and infinite values.
SELECT user_id, target AS churn, feature, value,
    CASE WHEN isfinite(value) THEN value END AS finite,
    CASE WHEN isfinite(value) THEN value ELSE 0 END AS input
FROM stored_features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^first_session_')))
