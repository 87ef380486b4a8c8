WITH lines AS (SELECT * FROM dwelling_report ORDER BY line_no OFFSET 11)
SELECT line_no, replace(regexp_replace(fields[1], '^\s+|\s+$', '', 'g'), '"', '') AS lga_name,
       TRY_CAST(fields[2] AS BIGINT) AS dwelling_records
FROM $split_lines
WHERE lga_name NOT IN ('', 'Total') AND regexp_full_match(fields[2], '[0-9]+') AND dwelling_records IS NOT NULL
