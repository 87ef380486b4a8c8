SELECT 'fact_fatal_crash' AS table_name, count(*) AS row_count,
       count(*) - count(date_id + holiday_id + location_id + road_id + vehicle_id + crash_type_id) AS unmatched_rows,
       coalesce(sum(number_fatalities), 0)::BIGINT AS deaths
FROM $fact_fatal_crash
UNION ALL
SELECT 'fact_person_fatality', count(*),
       count(*) - count(date_id + holiday_id + location_id + road_id + vehicle_id + crash_type_id + time_of_day_id),
           count(*)
FROM $fact_person_fatality
UNION ALL SELECT 'dim_location', count(*), NULL, NULL FROM $dim_location
UNION ALL SELECT 'dim_road', count(*), NULL, NULL FROM $dim_road
UNION ALL SELECT 'dim_vehicle', count(*), NULL, NULL FROM $dim_vehicle
UNION ALL SELECT 'dim_crash_type', count(*), NULL, NULL FROM $dim_crash_type
UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM $dim_date
UNION ALL SELECT 'dim_holiday', count(*), NULL, NULL FROM $dim_holiday
UNION ALL SELECT 'dim_person', count(*), NULL, NULL FROM $dim_person
UNION ALL SELECT 'dim_time', count(*), NULL, NULL FROM $dim_time
