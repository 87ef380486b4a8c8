WITH cells AS (
    SELECT table_name, column_name, IF(is_record, nullif(fields[list_position(header, column_name)], ''), NULL) AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM $csv_lines)
)
SELECT table_name, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+'))
                AND count(TRY_CAST(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled_count
FROM cells
GROUP BY table_name, column_name
