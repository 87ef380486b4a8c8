WITH records AS (
    SELECT file_name, line_no, map(list(column_name), list(key_value)) AS v
    FROM $declared_fields
    WHERE table_name = 'fact_person_fatality'
    GROUP BY file_name, line_no
    HAVING count(problem) = 0
)
SELECT file_name, line_no, v['fact_person_fatality_id'] AS fact_person_fatality_id, v['crash_id'] AS crash_id,
       v['date_id']::INTEGER AS date_id, v['holiday_id']::INTEGER AS holiday_id, v['person_id']::INTEGER AS person_id,
       v['location_id']::INTEGER AS location_id, v['road_id']::INTEGER AS road_id,
           v['vehicle_id']::INTEGER AS vehicle_id,
       v['crash_type_id']::INTEGER AS crash_type_id, v['time_of_day_id']::INTEGER AS time_of_day_id,
       v['fatality_count']::INTEGER AS fatality_count
FROM records
