-- Every delivered line with its table, its fields and the header of its file.
WITH lines AS (SELECT * FROM dimension_csv_lines UNION ALL SELECT * FROM fact_csv_lines)
SELECT split_part(file_name, '.', 1) AS table_name, file_name, line_no, fields,
       first_value(fields) OVER in_file AS header,
       row_number() OVER in_file > 1 AND line_text <> '' AS is_record
FROM $split_lines
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
