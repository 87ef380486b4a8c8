WITH cells AS $declared_fields, declared AS $declared_columns,
files AS (
    SELECT table_name, file_name, header, count(*) FILTER (is_record) AS records FROM $csv_lines GROUP BY ALL
), unsound AS (
    SELECT file_name FROM (SELECT *, unnest(header) AS column_name FROM files) ANTI JOIN declared
           USING (table_name, column_name)
    UNION SELECT file_name FROM cells WHERE problem IS NOT NULL OR (is_key AND key_value IS NULL)
    UNION (SELECT file_name FROM cells WHERE is_key
           QUALIFY row_number() OVER (PARTITION BY table_name, key_value ORDER BY file_name, line_no) > 1)
), known AS (
    SELECT column_name, key_value FROM cells ANTI JOIN unsound USING (file_name) WHERE is_key
), failed AS (
    SELECT file_name FROM unsound
    UNION SELECT file_name FROM cells ANTI JOIN known USING (column_name, key_value) WHERE is_foreign AND key_value
        IS NOT NULL
)
SELECT table_name, file_name,
       CASE WHEN file_name IS NULL THEN 'missing'
           WHEN file_name IN (FROM failed) THEN 'failed' ELSE 'loaded' END AS status,
       IF(file_name IS NULL OR file_name IN (FROM failed), 0, records) AS rows_loaded
FROM (SELECT DISTINCT table_name FROM declared) LEFT JOIN files USING (table_name)
