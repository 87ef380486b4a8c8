-- An enclosing relation `records`, with one row for each of the seven members that a crash gives.
WITH described AS (
    SELECT *, json_array(year, month, dayweek) AS date,
           json_array(christmas_period, easter_period) AS holiday,
           json_array(state, national_lga_name_2021, sa4_name_2021, national_remoteness_areas) AS place,
           json_array(national_road_type, speed_limit) AS road,
           json_array(bus_involvement, heavy_rigid_truck_involvement, articulated_truck_involvement) AS vehicle,
           json_array(crash_type) AS kind,
           json_array(time_of_day) AS daytime
    FROM records
)
FROM described UNPIVOT (member FOR dimension IN (date, holiday, place, road, vehicle, kind, daytime))
