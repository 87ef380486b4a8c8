-- The cleaning rules that all records share, applied to an enclosing relation `raw`.
WITH blanked AS (
    SELECT src_row, CASE WHEN COLUMNS(* EXCLUDE (src_row))::VARCHAR NOT IN ('Unknown', 'nan', '-9')
                         THEN COLUMNS(* EXCLUDE (src_row)) END
    FROM raw
), converted AS (
    SELECT * REPLACE (
        CASE WHEN dayweek IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday') THEN 'Weekday'
             WHEN dayweek IN ('Saturday', 'Sunday') THEN 'Weekend' END AS day_of_week,
        IF(speed_limit = '<40', 40,
           TRY_CAST(regexp_extract(speed_limit, '^ *([0-9]+)(\.[0-9]+)? *$', 1) AS INTEGER)) AS speed_limit,
        IF(bus_involvement IS NULL, 'Unknown',
           MAP {'Yes': 'True', 'No': 'False'}[bus_involvement]) AS bus_involvement,
        IF(heavy_rigid_truck_involvement IS NULL, 'Unknown',
           MAP {'Yes': 'True', 'No': 'False'}[heavy_rigid_truck_involvement]) AS heavy_rigid_truck_involvement,
        IF(articulated_truck_involvement IS NULL, 'Unknown',
           MAP {'Yes': 'True', 'No': 'False'}[articulated_truck_involvement]) AS articulated_truck_involvement,
        CASE christmas_period WHEN 'Yes' THEN true WHEN 'No' THEN false END AS christmas_period,
        CASE easter_period WHEN 'Yes' THEN true WHEN 'No' THEN false END AS easter_period,
        coalesce(national_lga_name_2021, 'Unknown') AS national_lga_name_2021,
        coalesce(sa4_name_2021, 'Unknown') AS sa4_name_2021,
        coalesce(national_remoteness_areas, 'Unknown') AS national_remoteness_areas
    )
    FROM blanked
)
SELECT * FROM converted
