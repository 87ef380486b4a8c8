-- Each fully matched death with the items of all fifteen feature columns.
SELECT fact_person_fatality_id, year, state, road_user, list_sort(list_distinct([
    'gender=' || gender, 'age_group=' || age_group, 'road_type=' || road_type, 'time_of_day=' || time_of_day,
    'crash_type=' || crash_type, 'day_type=' || day_type, 'road_user=' || road_user, 'state=' || state,
    'speed_limit=' || speed_limit, 'speed_category=' || speed_category,
    'easter_period=' || MAP {true: 'True', false: 'False'}[easter_period],
    'christmas_period=' || MAP {true: 'True', false: 'False'}[christmas_period],
    'bus_involvement=' || bus_involvement, 'heavy_rigid_truck_involvement=' || heavy_rigid_truck_involvement,
    'articulated_truck_involvement=' || articulated_truck_involvement
])) AS items
FROM $fatality_wide_table
