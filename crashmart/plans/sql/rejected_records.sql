WITH causes AS (
    SELECT 'crash_records' AS source, src_row, r.crash_id,
           CASE WHEN v.speed_limit IS NULL THEN 'speed_limit'
               WHEN v.time_of_day IS NULL THEN 'time_of_day' END AS column_name
    FROM $crash_values v JOIN crash_records r USING (src_row)
    UNION ALL
    SELECT 'fatality_records', src_row, r.crash_id,
           CASE WHEN v.speed_limit IS NULL THEN 'speed_limit' WHEN v.age IS NULL THEN 'age'
                WHEN v.time_of_day IS NULL THEN 'time_of_day' END
    FROM $person_values v JOIN fatality_records r USING (src_row)
)
SELECT source, src_row, crash_id, column_name AS failed_column, cell AS raw_value
FROM causes JOIN $raw_cells USING (source, src_row, column_name)
