WITH expected AS (
    SELECT file_name, fields, unnest((SELECT list(column_name) FROM (DESCRIBE bet_sessions))) AS column_name
    FROM $export_fields WHERE is_header
)
SELECT file_name, column_name, list_contains(fields, column_name) AS present,
    list_position(fields, column_name) AS header_position
FROM expected
