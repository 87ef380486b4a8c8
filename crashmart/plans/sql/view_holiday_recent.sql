SELECT state_full_name, IF(christmas_period OR easter_period, 'Holiday', 'Non-Holiday') AS holiday_flag,
       count(*) AS crashes, sum(number_fatalities)::BIGINT AS deaths,
       nullif(count(*) FILTER (year BETWEEN 2019 AND 2023), 0) AS recent_crashes,
       (sum(number_fatalities) FILTER (year BETWEEN 2019 AND 2023))::BIGINT AS recent_deaths
FROM $clean_crashes LEFT JOIN $state_names USING (state)
GROUP BY ALL
