-- Every person record with its values cleaned, before any row is dropped.
WITH raw AS (SELECT * FROM fatality_records)
SELECT * REPLACE (coalesce(gender, 'Unknown') AS gender,
       coalesce(nullif(road_user, 'Other/-9'), 'Unknown') AS road_user)
FROM $cleaned_values
