SELECT year, time_of_day, sum(number_fatalities)::BIGINT AS deaths, time_of_day || ': ' || deaths AS time_label
FROM $clean_crashes GROUP BY year, time_of_day
