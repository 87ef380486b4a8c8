WITH deaths AS (
    SELECT state, sum(number_fatalities) AS n FROM $clean_crashes WHERE year = 2023 GROUP BY ALL
), residents AS (
    SELECT state, sum(population_2023_lga) AS d FROM (SELECT DISTINCT ON (state, lga_name) * FROM $dim_location)
           GROUP BY ALL
)
SELECT state, n::BIGINT AS total_deaths_2023, d::BIGINT AS total_population,
       ((n * 20000000 + sign(n) * d) // nullif(2 * d, 0) * 0.01)::DECIMAL(24, 2) AS death_rate_per_100k_2023
FROM deaths JOIN residents USING (state)
