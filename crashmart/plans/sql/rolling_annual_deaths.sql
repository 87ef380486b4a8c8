WITH dated AS (
    SELECT state, make_date(year, month, 1) AS period, number_fatalities
    FROM $clean_crashes WHERE state IS NOT NULL AND year BETWEEN 1900 AND 2100 AND month BETWEEN 1 AND 12
), calendar AS (
    SELECT state, unnest((SELECT generate_series(min(period), max(period), INTERVAL 1 MONTH) FROM dated))::DATE
           AS period
    FROM dated GROUP BY state
), monthly AS (
    SELECT state, period, ifnull(sum(number_fatalities), 0)::BIGINT AS deaths
    FROM calendar LEFT JOIN dated USING (state, period) GROUP BY ALL
)
SELECT state, year(period)::INTEGER AS year, month(period)::INTEGER AS month, deaths,
       IF(row_number() OVER w >= 12, sum(deaths) OVER (w ROWS 11 PRECEDING), NULL)::BIGINT AS deaths_12m,
       IF(row_number() OVER w >= 24, sum(deaths) OVER (w ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING), NULL)::BIGINT
           AS previous_12m,
       (deaths_12m - previous_12m) / nullif(previous_12m, 0) AS change_ratio
FROM monthly
WINDOW w AS (PARTITION BY state ORDER BY period)
