WITH records AS (
    SELECT table_name, file_name, line_no, max(IF(is_key, key_value, NULL)) AS id,
           map(list(column_name), list(key_value)) AS n, map(list(column_name), list(raw_value)) AS s
    FROM $declared_fields
    GROUP BY table_name, file_name, line_no
    HAVING count(problem) = 0
), members AS (
    FROM records WHERE table_name LIKE 'dim%'
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY file_name, line_no) = 1
), deaths AS (
    SELECT f.file_name, f.line_no, f.n['fact_person_fatality_id'] AS fact_person_fatality_id,
           f.n['crash_id'] AS crash_id, f.n['fatality_count']::INTEGER AS fatality_count,
           d.n['year']::INTEGER AS year, d.n['month']::INTEGER AS month, d.n['quarter']::INTEGER AS quarter,
           d.s['day_of_week_name'] AS day_of_week_name, d.s['day_type'] AS day_type,
           lower(h.s['christmas_period']) = 'true' AS christmas_period,
           lower(h.s['easter_period']) = 'true' AS easter_period,
           p.n['age']::INTEGER AS age, p.s['age_group'] AS age_group, p.s['gender'] AS gender,
           p.s['road_user'] AS road_user, l.s['state'] AS state, l.s['lga_name'] AS lga_name,
           l.s['sa4_name'] AS sa4_name, l.s['remoteness_area'] AS remoteness_area, r.s['road_type'] AS road_type,
           r.n['speed_limit']::INTEGER AS speed_limit, r.s['speed_category'] AS speed_category,
           v.s['bus_involvement'] AS bus_involvement,
           v.s['heavy_rigid_truck_involvement'] AS heavy_rigid_truck_involvement,
           v.s['articulated_truck_involvement'] AS articulated_truck_involvement,
           c.s['crash_type'] AS crash_type, t.s['time_of_day'] AS time_of_day
    FROM records f
    JOIN members d ON d.table_name = 'dim_date' AND d.id = f.n['date_id']
    JOIN members h ON h.table_name = 'dim_holiday' AND h.id = f.n['holiday_id']
    JOIN members p ON p.table_name = 'dim_person' AND p.id = f.n['person_id']
    JOIN members l ON l.table_name = 'dim_location' AND l.id = f.n['location_id']
    JOIN members r ON r.table_name = 'dim_road' AND r.id = f.n['road_id']
    JOIN members v ON v.table_name = 'dim_vehicle' AND v.id = f.n['vehicle_id']
    JOIN members c ON c.table_name = 'dim_crash_type' AND c.id = f.n['crash_type_id']
    JOIN members t ON t.table_name = 'dim_time' AND t.id = f.n['time_of_day_id']
    WHERE f.table_name = 'fact_person_fatality'
)
SELECT *, list_sort(list_distinct([
    'gender=' || gender, 'age_group=' || age_group, 'road_type=' || road_type, 'time_of_day=' || time_of_day,
    'crash_type=' || crash_type, 'day_type=' || day_type, 'road_user=' || road_user, 'state=' || state,
    'speed_limit=' || speed_limit, 'easter_period=' || MAP {true: 'True', false: 'False'}[easter_period],
    'bus_involvement=' || bus_involvement
])) AS items
FROM deaths
