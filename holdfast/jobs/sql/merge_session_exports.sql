SELECT * EXCLUDE (file_name, line_no), file_name AS source_file
FROM (SELECT * FROM $clean_sessions UNION ALL BY NAME SELECT * FROM $load_sessions WHERE session_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1
