-- Every record as a map from session column to text, with the first reason for which it cannot be read.
WITH lines AS $export_fields,
declared AS (SELECT column_name, column_type, row_number() OVER () AS column_no FROM (DESCRIBE bet_sessions)),
cells AS (
    SELECT record.file_name, record.line_no, record.line_text,
        len(record.fields) = len(header.fields) AS is_complete,
        unnest(header.fields) AS column_name,
        nullif(nullif(unnest(record.fields), ''), 'NaN') AS text
    FROM lines record JOIN lines header ON header.file_name = record.file_name AND header.is_header
    WHERE NOT record.is_header AND record.line_text <> ''
),
checked AS (
    SELECT *, CASE
        WHEN text IS NULL THEN true
        WHEN column_name IN ('is_weekend', 'is_holiday', 'bonus_used') THEN text IN ('0', '1', 'False', 'True')
        WHEN column_type = 'INTEGER' THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS INTEGER) IS NOT NULL
        WHEN column_type = 'DOUBLE' THEN regexp_full_match(text, '-?(\d+\.?\d*|\.\d+)')
        WHEN column_type = 'DATE' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
        WHEN column_type = 'TIMESTAMP' THEN try_cast(text[:10] AS DATE) IS NOT NULL
            AND regexp_full_match(text,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
        ELSE true
    END AS is_readable
    FROM cells LEFT JOIN declared USING (column_name)
)
SELECT file_name, line_no, line_text,
    map_from_entries(list((column_name, text)) FILTER (column_no IS NOT NULL)) AS field,
    CASE WHEN NOT is_complete THEN 'wrong field count'
        ELSE 'unreadable ' || arg_min(column_name, column_no) FILTER (NOT is_readable) END AS problem
FROM checked
GROUP BY file_name, line_no, line_text, is_complete
