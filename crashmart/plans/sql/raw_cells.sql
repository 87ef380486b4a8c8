-- One row per cell of the crash and person records, as text.
SELECT 'crash_records' AS source, *
FROM (SELECT src_row, nullif(year, -9) AS known_year, COLUMNS(* EXCLUDE (src_row))::VARCHAR FROM crash_records)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_row, known_year))))
UNION ALL
SELECT 'fatality_records', *
FROM (SELECT src_row, nullif(year, -9) AS known_year, COLUMNS(* EXCLUDE (src_row))::VARCHAR FROM fatality_records)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_row, known_year))))
