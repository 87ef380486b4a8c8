SELECT source, known_year AS year, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell IN ('Unknown', 'nan', '-9') OR (column_name = 'road_user' AND cell = 'Other/-9'))
           AS sentinel_count,
       sum(count(cell)) OVER (PARTITION BY source, column_name) = 0 AS empty_column
FROM $raw_cells
GROUP BY source, known_year, column_name
