-- Keys are generated, so only the crash id, which is taken over from the records, can be at fault.
SELECT 'fact_fatal_crash' AS table_name, 'fact_crash_id' AS column_name, crash_id AS key_value, count(*) AS row_count,
       IF(crash_id IS NULL, 'null_key', 'repeated_key') AS problem
FROM $clean_crashes
GROUP BY crash_id
HAVING crash_id IS NULL OR count(*) > 1
