WITH records AS (
    SELECT c.*, reported_at, true AS is_crash FROM $clean_crashes c JOIN crash_records USING (src_row)
    UNION ALL BY NAME
    SELECT p.*, reported_at, false AS is_crash FROM $clean_fatalities p JOIN fatality_records USING (src_row)
), described AS (
    SELECT is_crash, src_row, crash_id, year, month, dayweek,
           CASE WHEN year(reported_at) < 2023 THEN 1 WHEN year(reported_at) = 2023 THEN 2 ELSE 3 END AS delivery,
           json_array(year, month, dayweek) AS date,
           json_array(christmas_period, easter_period) AS holiday,
           json_array(age, gender, road_user) AS person,
           json_array(state, national_lga_name_2021, sa4_name_2021, national_remoteness_areas) AS place,
           json_array(national_road_type, speed_limit) AS road,
           json_array(bus_involvement, heavy_rigid_truck_involvement, articulated_truck_involvement) AS vehicle,
           json_array(crash_type) AS kind,
           json_array(time_of_day) AS daytime
    FROM records
), sightings AS (
    FROM described UNPIVOT (member FOR dimension IN (date, holiday, person, place, road, vehicle, kind, daytime))
), members AS (
    SELECT dimension, member, min(delivery) AS known_from,
           (row_number() OVER (
               PARTITION BY dimension
               ORDER BY min(delivery), min(IF(dimension = 'date', (year, month, dayweek), NULL)),
                        min([delivery, src_row])
           ))::INTEGER AS id
    FROM sightings
    WHERE is_crash <> (dimension = 'person')
    GROUP BY dimension, member
), keyed AS (
    SELECT src_row, delivery, crash_id, map(list(dimension), list(IF(known_from <= delivery, id, NULL))) AS ids
    FROM sightings LEFT JOIN members USING (dimension, member)
    WHERE NOT is_crash
    GROUP BY ALL
)
SELECT src_row, delivery, row_number() OVER (ORDER BY delivery, src_row) AS fact_person_fatality_id, crash_id,
       ids['date'] AS date_id, ids['holiday'] AS holiday_id, ids['person'] AS person_id, ids['place'] AS location_id,
       ids['road'] AS road_id, ids['vehicle'] AS vehicle_id, ids['kind'] AS crash_type_id,
       ids['daytime'] AS time_of_day_id, 1 AS fatality_count
FROM keyed
