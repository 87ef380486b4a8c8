WITH counted AS (
    SELECT time_of_day, histogram(road_type) AS n, count(*) AS deaths
    FROM $person_star WHERE year = 2024 AND time_of_day_id + road_id IS NOT NULL AND (christmas_period OR easter_period)
    GROUP BY ALL
), known AS (
    SELECT time_of_day, deaths, n['Access road']::BIGINT AS access_road, n['Arterial Road']::BIGINT AS arterial_road,
           n['Busway']::BIGINT AS busway, n['Collector Road']::BIGINT AS collector_road,
               n['Local Road']::BIGINT AS local_road,
           n['National or State Highway']::BIGINT AS national_or_state_highway,
           n['Pedestrian Thoroughfare']::BIGINT AS pedestrian_thoroughfare,
           n['Sub-arterial Road']::BIGINT AS sub_arterial_road, n['Undetermined']::BIGINT AS undetermined
    FROM counted
)
SELECT * EXCLUDE (deaths),
       nullif(deaths - ifnull(list_sum([*COLUMNS(* EXCLUDE (time_of_day, deaths))]), 0), 0)::BIGINT AS other_road
FROM known
