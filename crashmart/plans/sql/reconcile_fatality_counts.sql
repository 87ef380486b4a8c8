SELECT crash_id, number_fatalities AS reported_deaths, coalesce(people, 0) AS listed_deaths,
       CASE WHEN src_row IS NULL THEN 'no_crash' WHEN people IS NULL THEN 'no_people'
            WHEN number_fatalities IS NULL THEN 'toll_missing'
            WHEN people < number_fatalities THEN 'too_few' WHEN people > number_fatalities THEN 'too_many' END AS status
FROM $latest_crashes
FULL JOIN (SELECT crash_id, count(*) AS people FROM $clean_fatalities WHERE crash_id IS NOT NULL GROUP BY ALL)
    USING (crash_id)
WHERE status IS NOT NULL
