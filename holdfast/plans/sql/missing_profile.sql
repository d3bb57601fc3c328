WITH gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM $clean_sessions)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
SELECT column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS data_type,
    missing_count,
    100 * missing_count / n_rows AS missing_pct,
    CASE WHEN missing_pct > 50 THEN 'high' WHEN missing_pct > 10 THEN 'medium' ELSE 'low' END AS severity,
    (row_number() OVER (ORDER BY missing_count DESC, column_name))::INTEGER AS worst_rank
FROM (SELECT *, (SELECT count(*) FROM bet_sessions) AS n_rows FROM gaps)
JOIN (DESCRIBE bet_sessions) USING (column_name)
WHERE missing_count > 0
