SELECT table_name, key_value, count(*) AS record_count, count(DISTINCT file_name) AS file_count
FROM $declared_fields
WHERE is_key
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
