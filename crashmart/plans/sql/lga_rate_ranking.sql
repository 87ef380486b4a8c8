WITH areas AS (
    SELECT state, lga_name, ifnull(sum(number_fatalities) FILTER (year BETWEEN 2019 AND 2023), 0) AS n,
           population_2023_lga AS population, dwelling_records AS dwellings
    FROM $crash_star WHERE state IS NOT NULL AND lga_name <> 'Unknown' GROUP BY ALL
), rated AS (
    SELECT state, lga_name, n::BIGINT AS deaths, population, dwellings,
           ((n * 20000000 + sign(n) * population) // nullif(2 * population, 0) * 0.01)::DECIMAL(24, 2)
               AS deaths_per_100k,
           ((n * 2000000 + sign(n) * dwellings) // nullif(2 * dwellings, 0) * 0.01)::DECIMAL(24, 2)
               AS deaths_per_10k_dwellings
    FROM areas
)
SELECT *, IF(deaths_per_100k IS NULL, NULL,
             1 + (SELECT count(*) FROM rated o WHERE o.state = r.state
                 AND o.deaths_per_100k > r.deaths_per_100k))::INTEGER AS state_rank
FROM rated r
