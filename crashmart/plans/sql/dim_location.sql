WITH places AS (
    SELECT (row_number() OVER (ORDER BY min(src_row)))::INTEGER AS location_id, state,
           national_lga_name_2021 AS lga_name, sa4_name_2021 AS sa4_name, national_remoteness_areas AS remoteness_area
    FROM $clean_crashes GROUP BY state, national_lga_name_2021, sa4_name_2021, national_remoteness_areas
), populations AS (
    SELECT DISTINCT ON (sheet_name, area_name) * FROM $read_population_tables ORDER BY row_no
), dwellings AS (
    SELECT DISTINCT ON (lga_name) * FROM $read_dwelling_counts ORDER BY line_no
)
SELECT p.*, a.population_2023 AS population_2023_lga, r.population_2023 AS population_2023_remoteness,
       d.dwelling_records
FROM places p
LEFT JOIN populations a ON a.sheet_name = 'Table 1' AND a.area_name = p.lga_name
LEFT JOIN populations r ON r.sheet_name = 'Table 3' AND r.area_name = p.remoteness_area
LEFT JOIN dwellings d ON d.lga_name = p.lga_name
