SELECT fact_person_fatality_id, crash_id, date_id, holiday_id, person_id, location_id, road_id, vehicle_id,
       crash_type_id, time_of_day_id, 1 AS fatality_count
FROM $person_star
