WITH cells AS (
    SELECT time_of_day, road_type, count(*) AS deaths,
           sum(count(*)) OVER (PARTITION BY time_of_day) AS by_time, sum(count(*))
               OVER (PARTITION BY road_type) AS by_road
    FROM $person_star
    WHERE year = 2024 AND time_of_day_id IS NOT NULL
      AND road_type IN ('Access road', 'Arterial Road', 'Busway', 'Collector Road', 'Local Road',
                        'National or State Highway', 'Pedestrian Thoroughfare', 'Sub-arterial Road')
    GROUP BY time_of_day, road_type
)
SELECT time_of_day, road_type, deaths,
       (dense_rank() OVER (ORDER BY by_time DESC, time_of_day))::INTEGER AS time_rank,
       (dense_rank() OVER (ORDER BY by_road DESC, road_type))::INTEGER AS road_rank
FROM cells
