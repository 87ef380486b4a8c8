WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY sheet_name ORDER BY row_no) AS from_top,
              row_number() OVER (PARTITION BY sheet_name ORDER BY row_no DESC) AS from_bottom
    FROM population_sheets
)
SELECT sheet_name, body.row_no,
       lower(trim(regexp_replace(head.cells[2], '[^\pL\pN_]+', '_', 'g'), '_')) AS area_kind,
       body.cells[2] AS area_name,
       TRY_CAST(regexp_extract(body.cells[len(head.cells)], '^ *([0-9]+)(\.0)? *$', 1) AS BIGINT) AS population_2023
FROM placed body JOIN placed head USING (sheet_name)
WHERE head.from_top = 7 AND body.from_top > 7 AND body.from_bottom > 2
    AND coalesce(body.cells[2], '') NOT ILIKE '%total%'
