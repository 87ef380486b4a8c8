WITH winners AS (
    FROM $crash_versions WHERE valid_to IS NULL AND revision_id IS NOT NULL
), records AS (
    FROM $clean_crashes UNION ALL BY NAME FROM winners WHERE NOT withdrawn
), sightings AS (
    FROM $member_sightings
), members AS (
    SELECT dimension, member,
           (row_number() OVER (
               PARTITION BY dimension
               ORDER BY IF(count(src_row) > 0, NULL, min(revision_id)) NULLS FIRST,
                        min(IF(dimension = 'date', (year, month, dayweek), NULL)), min(src_row)
           ))::INTEGER AS id
    FROM sightings
    GROUP BY dimension, member
), keyed AS (
    SELECT crash_id, revision_id, number_fatalities, map(list(dimension), list(id)) AS ids
    FROM sightings JOIN members USING (dimension, member)
    WHERE revision_id IS NOT NULL
    GROUP BY ALL
), revised AS (
    SELECT * EXCLUDE (ids), ids['date'] AS date_id, ids['holiday'] AS holiday_id, ids['place'] AS location_id,
           ids['road'] AS road_id, ids['vehicle'] AS vehicle_id, ids['kind'] AS crash_type_id,
           ids['daytime'] AS time_of_day_id
    FROM keyed
), people AS (
    FROM $fact_person_fatality
), facts AS (
    FROM $fact_fatal_crash ANTI JOIN winners USING (crash_id)
    UNION ALL BY NAME SELECT * EXCLUDE (time_of_day_id) FROM revised
    UNION ALL BY NAME FROM people ANTI JOIN winners USING (crash_id)
    UNION ALL BY NAME
    SELECT fact_person_fatality_id, person_id, fatality_count, revised.* FROM people JOIN revised USING (crash_id)
)
SELECT IF(fatality_count IS NULL, 'fact_fatal_crash', 'fact_person_fatality') AS table_name,
       coalesce(fact_person_fatality_id, crash_id) AS fact_id, crash_id, revision_id, date_id, holiday_id, person_id,
       location_id, road_id, vehicle_id, crash_type_id, time_of_day_id,
       coalesce(fatality_count, number_fatalities) AS deaths
FROM facts
