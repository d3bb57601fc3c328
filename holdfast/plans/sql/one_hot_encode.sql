WITH cells AS (
    SELECT user_id, source, level
    FROM $feature_matrix UNPIVOT INCLUDE NULLS (
        level FOR source IN (first_session_device, first_session_game_type, first_session_campaign)
    )
),
features AS (
    SELECT source, level FROM cells WHERE level IS NOT NULL GROUP BY source, level
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY level) > 1
)
SELECT user_id, source || '_' || features.level AS feature, if(cells.level = features.level, 1, 0) AS flag
FROM cells JOIN features USING (source)
