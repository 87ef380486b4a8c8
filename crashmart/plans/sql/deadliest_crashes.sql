WITH worst AS (
    SELECT year, (row_number() OVER (PARTITION BY year ORDER BY number_fatalities DESC, crash_id))::INTEGER
           AS crash_rank,
           crash_id, state, number_fatalities
    FROM $latest_crashes WHERE year IS NOT NULL AND number_fatalities IS NOT NULL
    QUALIFY crash_rank <= 10
)
SELECT worst.*, count(src_row) AS listed_deaths, min(age) AS youngest, max(age) AS oldest,
       list_sort(list_distinct(list(road_user))) AS road_users
FROM worst LEFT JOIN $clean_fatalities USING (crash_id)
GROUP BY ALL
