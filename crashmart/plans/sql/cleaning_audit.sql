WITH cells AS $raw_cells, rejected AS $rejected_records,
kept AS (SELECT * FROM cells ANTI JOIN rejected USING (source, src_row)),
day_types AS (
    SELECT 'crash_records' AS source, src_row, day_of_week FROM $clean_crashes
    UNION ALL SELECT 'fatality_records', src_row, day_of_week FROM $clean_fatalities
), steps AS (
    SELECT source, 'special_missing' AS step, column_name FROM cells WHERE column_name = 'road_user'
           AND cell = 'Other/-9'
    UNION ALL SELECT source, 'sentinel', column_name FROM cells WHERE cell IN ('Unknown', 'nan', '-9')
    UNION ALL SELECT source, 'repaired', column_name FROM cells WHERE column_name = 'speed_limit' AND cell = '<40'
    UNION ALL SELECT source, 'dropped', failed_column FROM rejected
    UNION ALL
    SELECT source, 'filled', column_name FROM kept
    WHERE column_name IN ('national_lga_name_2021', 'sa4_name_2021', 'national_remoteness_areas', 'gender', 'road_user')
      AND (cell IS NULL OR cell IN ('Unknown', 'nan', '-9') OR (column_name = 'road_user' AND cell = 'Other/-9'))
    UNION ALL
    SELECT source, 'reassigned', column_name FROM kept JOIN day_types USING (source, src_row)
    WHERE column_name = 'day_of_week' AND day_of_week IS DISTINCT FROM IF(cell IN ('Unknown', 'nan', '-9'), NULL, cell)
)
SELECT source, step, column_name, count(*) AS affected FROM steps GROUP BY ALL
