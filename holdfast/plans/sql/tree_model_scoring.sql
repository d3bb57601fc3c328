WITH RECURSIVE cells AS MATERIALIZED $feature_cells,
walk AS (
    SELECT user_id, unnest((
        SELECT list(node_id) FROM tree_model
        WHERE node_id NOT IN (SELECT unnest([left_id, right_id]) FROM tree_model WHERE NOT is_leaf)
    )) AS node_id
    FROM stored_features
    UNION ALL
    SELECT user_id, if(coalesce(input, 0) <= threshold, left_id, right_id)
    FROM walk JOIN tree_model USING (node_id) LEFT JOIN cells USING (user_id, feature)
    WHERE NOT is_leaf
)
SELECT user_id, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS probability, if(margin > 0, 1, 0) AS predicted
FROM walk JOIN tree_model USING (node_id)
WHERE is_leaf
GROUP BY user_id
