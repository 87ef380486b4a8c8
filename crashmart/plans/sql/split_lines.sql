-- The unquoted fields of each line of an enclosing relation `lines`.
SELECT *, list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
) AS fields
FROM lines
