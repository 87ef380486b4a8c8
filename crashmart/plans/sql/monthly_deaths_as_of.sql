SELECT year, month, state, count(*) AS crashes, ifnull(sum(number_fatalities), 0)::BIGINT AS deaths
FROM $crash_version_history
WHERE NOT withdrawn AND ifnull(valid_from <= '2024-01-01', true) AND ifnull(valid_to > '2024-01-01', true)
GROUP BY ALL
