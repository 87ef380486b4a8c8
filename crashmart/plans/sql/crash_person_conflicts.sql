WITH of_crash AS (
    FROM (SELECT crash_id, COLUMNS(* EXCLUDE (src_row, crash_id, day_of_week))::VARCHAR FROM $latest_crashes)
    UNPIVOT INCLUDE NULLS (crash_value FOR column_name IN (COLUMNS(* EXCLUDE (crash_id))))
), of_person AS (
    FROM (SELECT src_row, crash_id, COLUMNS(* EXCLUDE (src_row, crash_id))::VARCHAR FROM $clean_fatalities)
    UNPIVOT INCLUDE NULLS (person_value FOR column_name IN (COLUMNS(* EXCLUDE (src_row, crash_id))))
)
SELECT src_row, crash_id, column_name, crash_value, person_value
FROM of_person JOIN of_crash USING (crash_id, column_name)
WHERE crash_value IS DISTINCT FROM person_value
