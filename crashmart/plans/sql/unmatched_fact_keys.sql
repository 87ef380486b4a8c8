SELECT own_year AS year, key_column, count(*) - count(id) AS unmatched_rows, count(*) AS year_rows,
       unmatched_rows / year_rows AS unmatched_share
FROM $person_star UNPIVOT INCLUDE NULLS (
    id FOR key_column IN (date_id, holiday_id, person_id, location_id, road_id, vehicle_id, crash_type_id,
        time_of_day_id)
)
GROUP BY own_year, key_column
HAVING unmatched_rows > 0
