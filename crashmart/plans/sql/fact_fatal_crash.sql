SELECT crash_id AS fact_crash_id, crash_id, date_id, holiday_id, location_id, road_id, vehicle_id, crash_type_id,
       number_fatalities, 1 AS crash_count
FROM $crash_star
