-- One row per delivered record and declared column.
SELECT table_name, file_name, line_no, column_name, is_key,
       nullif(fields[list_position(header, column_name)], '') AS raw_value,
       CASE kind WHEN 'int' THEN TRY_CAST(regexp_extract(raw_value, '^(-?[0-9]+)(\.0)?$', 1) AS INTEGER)
                 WHEN 'bigint' THEN TRY_CAST(regexp_extract(raw_value, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) END
                     AS key_value,
       CASE WHEN raw_value IS NULL THEN NULL
            WHEN kind IN ('int', 'bigint') THEN IF(key_value IS NULL, 'bad_type', NULL)
            WHEN kind = 'boolean' THEN IF(lower(raw_value) IN ('true', 'false'), NULL, 'bad_type')
            WHEN length(raw_value) > TRY_CAST(kind AS INTEGER) THEN 'too_long' END AS problem,
       table_name LIKE 'fact%' AND suffix(column_name, '_id') AND NOT is_key AND column_name <> 'crash_id' AS is_foreign
FROM $csv_lines JOIN $declared_columns USING (table_name)
WHERE is_record
