WITH records AS (
    SELECT c.*, CASE WHEN year(reported_at) < 2023 THEN 1 WHEN year(reported_at) = 2023 THEN 2 ELSE 3 END AS delivery
    FROM $clean_crashes c JOIN crash_records USING (src_row)
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY src_row) AS fact_person_fatality_id FROM $clean_fatalities
), sightings AS (
    FROM $member_sightings
), members AS (
    SELECT dimension, member, min(delivery) AS known_from,
           (row_number() OVER (
               PARTITION BY dimension
               ORDER BY min(delivery), min(IF(dimension = 'date', (year, month, dayweek), NULL)),
                        min([delivery, src_row])
           ))::INTEGER AS id
    FROM sightings
    WHERE delivery IS NOT NULL
    GROUP BY dimension, member
), keyed AS (
    SELECT fact_person_fatality_id, map(list(dimension), list(id)) AS ids,
           count(nullif(known_from, 1))::INTEGER AS keys_filled, max(nullif(known_from, 1)) AS last_filled_in
    FROM sightings LEFT JOIN members USING (dimension, member)
    WHERE delivery IS NULL
    GROUP BY ALL
)
SELECT fact_person_fatality_id, crash_id, ids['date'] AS date_id, ids['holiday'] AS holiday_id, person_id,
       ids['place'] AS location_id, ids['road'] AS road_id, ids['vehicle'] AS vehicle_id, ids['kind'] AS crash_type_id,
       ids['daytime'] AS time_of_day_id, fatality_count, keys_filled, last_filled_in
FROM keyed JOIN $fact_person_fatality USING (fact_person_fatality_id)
