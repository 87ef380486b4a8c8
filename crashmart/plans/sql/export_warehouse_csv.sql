WITH exported AS (
    SELECT 'dim_location' AS table_name, to_json(t) AS record FROM $dim_location t
    UNION ALL SELECT 'dim_road', to_json(t) FROM $dim_road t
    UNION ALL SELECT 'dim_vehicle', to_json(t) FROM $dim_vehicle t
    UNION ALL SELECT 'dim_crash_type', to_json(t) FROM $dim_crash_type t
    UNION ALL SELECT 'dim_date', to_json(t) FROM $dim_date t
    UNION ALL SELECT 'dim_holiday', to_json(t) FROM $dim_holiday t
    UNION ALL SELECT 'dim_person', to_json(t) FROM $dim_person t
    UNION ALL SELECT 'dim_time', to_json(t) FROM $dim_time t
    UNION ALL SELECT 'fact_fatal_crash', to_json(t) FROM $fact_fatal_crash t
    UNION ALL SELECT 'fact_person_fatality', to_json(t) FROM $fact_person_fatality t
), cells AS (
    SELECT table_name, column_name, nullif(record ->> column_name, '') AS cell
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM exported)
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS empty_count,
       count(DISTINCT cell) AS distinct_count
FROM cells GROUP BY ALL
