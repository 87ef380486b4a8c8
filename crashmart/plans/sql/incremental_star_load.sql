WITH delivered AS (
    SELECT c.*, CASE WHEN year(reported_at) < 2023 THEN 1 WHEN year(reported_at) = 2023 THEN 2 ELSE 3 END AS delivery,
           [delivery, src_row] AS arrival
    FROM $clean_crashes c JOIN crash_records USING (src_row)
), firsts AS (
    SELECT *,
        min(delivery) OVER (PARTITION BY year, month, dayweek) AS first_date,
        min(arrival) OVER (PARTITION BY christmas_period, easter_period) AS first_holiday,
        min(arrival) OVER (PARTITION BY state, national_lga_name_2021, sa4_name_2021, national_remoteness_areas)
            AS first_place,
        min(arrival) OVER (PARTITION BY national_road_type, speed_limit) AS first_road,
        min(arrival) OVER (PARTITION BY bus_involvement, heavy_rigid_truck_involvement, articulated_truck_involvement)
            AS first_vehicle,
        min(arrival) OVER (PARTITION BY crash_type) AS first_type
    FROM delivered
)
SELECT src_row, delivery, crash_id,
       (dense_rank() OVER (ORDER BY first_date, year NULLS LAST, month NULLS LAST, dayweek NULLS LAST))::INTEGER
           AS date_id,
       (dense_rank() OVER (ORDER BY first_holiday))::INTEGER AS holiday_id,
       (dense_rank() OVER (ORDER BY first_place))::INTEGER AS location_id,
       (dense_rank() OVER (ORDER BY first_road))::INTEGER AS road_id,
       (dense_rank() OVER (ORDER BY first_vehicle))::INTEGER AS vehicle_id,
       (dense_rank() OVER (ORDER BY first_type))::INTEGER AS crash_type_id,
       number_fatalities
FROM firsts
