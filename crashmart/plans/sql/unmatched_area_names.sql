WITH listed AS (
    SELECT area_name, lower(regexp_replace(trim(area_name), ' \(\pL+\)$', '')) AS offered
    FROM $read_population_tables WHERE sheet_name = 'Table 1' AND area_name IS NOT NULL
), unmatched AS (
    SELECT national_lga_name_2021 AS lga_name, count(*) AS crashes,
           lower(regexp_replace(trim(lga_name), ' \(\pL+\)$', '')) AS sought
    FROM $clean_crashes
    WHERE lga_name <> 'Unknown' AND lga_name NOT IN (SELECT area_name FROM listed)
    GROUP BY lga_name
), near AS (
    -- levenshtein counts bytes, so the characters of each pair are first mapped to one byte each.
    SELECT lga_name, area_name,
           array_to_string(list_distinct(string_split(sought || offered, '')), '') AS alphabet,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes,
           levenshtein(translate(sought, alphabet, bytes), translate(offered, alphabet, bytes))::INTEGER AS distance
    FROM unmatched JOIN listed ON abs(length(sought) - length(offered)) <= 2
)
SELECT DISTINCT ON (lga_name) lga_name, crashes, area_name AS suggested_name, distance
FROM unmatched LEFT JOIN (SELECT * FROM near WHERE distance <= 2) USING (lga_name)
ORDER BY distance, area_name
