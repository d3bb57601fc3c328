SELECT feature,
    list_position((SELECT list(column_name) FROM (DESCRIBE SELECT COLUMNS('^first_') FROM stored_features)), feature)
        AS feature_no,
    count(*) AS users,
    count(*) FILTER (value IS NULL OR isnan(value)) AS missing_count,
    count(DISTINCT value) FILTER (NOT isnan(value)) AS distinct_values,
    distinct_values = 2 AS is_binary
FROM $feature_cells
GROUP BY feature
