SELECT (row_number() OVER (ORDER BY min(src_row)))::INTEGER AS vehicle_id,
       bus_involvement, heavy_rigid_truck_involvement, articulated_truck_involvement
FROM $clean_crashes GROUP BY bus_involvement, heavy_rigid_truck_involvement, articulated_truck_involvement
