-- Every export line as a list of unquoted fields.
SELECT *,
    line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM session_csv_lines
