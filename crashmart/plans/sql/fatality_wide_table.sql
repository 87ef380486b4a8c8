SELECT fact_person_fatality_id, crash_id, year, month, quarter, day_of_week_name, day_type, christmas_period,
       easter_period, age, age_group, gender, road_user, state, lga_name, sa4_name, remoteness_area, road_type,
       speed_limit, speed_category, bus_involvement, heavy_rigid_truck_involvement, articulated_truck_involvement,
       crash_type, time_of_day
FROM $person_star
WHERE date_id + holiday_id + location_id + road_id + vehicle_id + crash_type_id + time_of_day_id IS NOT NULL
