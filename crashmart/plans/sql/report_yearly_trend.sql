WITH totals AS (
    SELECT year, crash_type, speed_category, count(*) AS total_fatalities
    FROM $person_star WHERE date_id + crash_type_id + road_id IS NOT NULL
    GROUP BY ROLLUP (year), GROUPING SETS ((crash_type, speed_category), crash_type, speed_category)
)
SELECT year, ifnull(crash_type, 'All Crash Types') AS crash_type,
       ifnull(speed_category, 'All Speed Zones') AS speed_category, total_fatalities
FROM totals
