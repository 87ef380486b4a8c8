-- Every crash record with its values cleaned, before any row is dropped.
WITH raw AS (SELECT * FROM crash_records) SELECT * FROM $cleaned_values
