WITH cells AS $declared_fields
SELECT table_name, column_name, key_value, count(*) AS record_count, min(file_name) AS first_file
FROM cells ANTI JOIN (SELECT * FROM cells WHERE is_key) USING (column_name, key_value)
WHERE is_foreign AND key_value IS NOT NULL
GROUP BY ALL
