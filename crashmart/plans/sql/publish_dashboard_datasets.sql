SELECT dataset, row_count, ifnull(deaths, 0)::BIGINT AS deaths
FROM (
    SELECT 'view_road_time' AS dataset, count(*) AS row_count, sum(deaths) AS deaths FROM $view_road_time
    UNION ALL SELECT 'view_age_user', count(*), sum(deaths) FROM $view_age_user
    UNION ALL SELECT 'view_month_time', count(*), sum(deaths) FROM $view_month_time
    UNION ALL SELECT 'view_holiday_matrix', count(*), sum(list_sum([*COLUMNS(* EXCLUDE (time_of_day))]))
        FROM $view_holiday_matrix
    UNION ALL SELECT 'view_state_map', count(*), sum(total_deaths_2023) FROM $view_state_map
    UNION ALL SELECT 'view_yearly_trend', count(*), sum(deaths) FROM $view_yearly_trend
)
