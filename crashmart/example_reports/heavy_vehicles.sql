-- The share of each state's fatal crashes that involve a bus or a truck, by remoteness.
SELECT
    l.state,
    l.remoteness_area,
    count(*) AS crashes,
    avg(IF('True' IN (v.bus_involvement, v.heavy_rigid_truck_involvement, v.articulated_truck_involvement), 1, 0))
        AS heavy_vehicle_share
FROM fact_fatal_crash f
JOIN dim_location l USING (location_id)
JOIN dim_vehicle v USING (vehicle_id)
GROUP BY l.state, l.remoteness_area
ORDER BY l.state, l.remoteness_area;
