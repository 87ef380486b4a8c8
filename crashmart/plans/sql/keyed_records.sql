-- An enclosing relation `records` with the members that its rows have in the crash-derived dimensions.
SELECT c.src_row, c.crash_id, d.*, h.*, l.*, r.*, v.*, y.*, t.*
FROM records c
LEFT JOIN $dim_date d ON (d.year, d.month, d.day_of_week_name) IS NOT DISTINCT FROM (c.year, c.month, c.dayweek)
LEFT JOIN $dim_holiday h ON (h.christmas_period, h.easter_period) IS NOT DISTINCT
    FROM (c.christmas_period, c.easter_period)
LEFT JOIN $dim_location l ON (l.state, l.lga_name, l.sa4_name, l.remoteness_area)
    IS NOT DISTINCT FROM (c.state, c.national_lga_name_2021, c.sa4_name_2021, c.national_remoteness_areas)
LEFT JOIN $dim_road r ON (r.road_type, r.speed_limit) IS NOT DISTINCT FROM (c.national_road_type, c.speed_limit)
LEFT JOIN $dim_vehicle v ON (v.bus_involvement, v.heavy_rigid_truck_involvement, v.articulated_truck_involvement)
    IS NOT DISTINCT FROM (c.bus_involvement, c.heavy_rigid_truck_involvement, c.articulated_truck_involvement)
LEFT JOIN $dim_crash_type y ON y.crash_type IS NOT DISTINCT FROM c.crash_type
LEFT JOIN $dim_time t ON t.time_of_day = c.time_of_day
