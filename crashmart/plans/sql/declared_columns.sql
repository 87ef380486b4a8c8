-- The warehouse columns. A number after the colon is the greatest length of a text.
WITH tables(table_name, layout) AS (VALUES
    ('dim_location', 'location_id state:20 lga_name:100 sa4_name:100 remoteness_area:100 population_2023_lga '
                     || 'population_2023_remoteness dwelling_records'),
    ('dim_crash_type', 'crash_type_id crash_type:20'),
    ('dim_date', 'date_id year month quarter day_of_week_name:20 day_type:10'),
    ('dim_holiday', 'holiday_id christmas_period:boolean easter_period:boolean'),
    ('dim_person', 'person_id age age_group:10 gender:20 road_user:50'),
    ('dim_time', 'time_of_day_id time_of_day:20'),
    ('dim_vehicle', 'vehicle_id bus_involvement:10 heavy_rigid_truck_involvement:10 articulated_truck_involvement:10'),
    ('dim_road', 'road_id road_type:50 speed_limit speed_category:20'),
    ('fact_fatal_crash', 'fact_crash_id:bigint crash_id:bigint date_id holiday_id location_id road_id vehicle_id '
                         || 'crash_type_id number_fatalities crash_count'),
    ('fact_person_fatality', 'fact_person_fatality_id:bigint crash_id:bigint date_id holiday_id person_id location_id '
                             || 'road_id vehicle_id crash_type_id time_of_day_id fatality_count')
), entries AS (SELECT table_name, layout, unnest(string_split(layout, ' ')) AS entry FROM tables)
SELECT table_name, split_part(entry, ':', 1) AS column_name,
       coalesce(nullif(split_part(entry, ':', 2), ''), 'int') AS kind,
       entry = split_part(layout, ' ', 1) AS is_key
FROM entries
