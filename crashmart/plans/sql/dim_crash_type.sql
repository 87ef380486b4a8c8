SELECT (row_number() OVER (ORDER BY min(src_row)))::INTEGER AS crash_type_id, crash_type
FROM $clean_crashes GROUP BY crash_type
