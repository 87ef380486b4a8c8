WITH deaths AS (SELECT month, time_of_day FROM $person_star WHERE year = 2024 AND time_of_day_id IS NOT NULL)
SELECT month, time_of_day, count(*) AS total_fatalities FROM deaths GROUP BY ALL
UNION ALL
SELECT month, 'All Times', count(*) FROM deaths GROUP BY ALL
