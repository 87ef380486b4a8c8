SELECT report, year, month, holiday_id, state, time_of_day, road_type, age_group, road_user, crash_type,
       speed_category, total_fatalities, total_population, death_rate_per_100k_2023
FROM (
    SELECT 'report_time_road' AS report, * FROM $report_time_road
    UNION ALL BY NAME SELECT 'report_age_user' AS report, * FROM $report_age_user
    UNION ALL BY NAME SELECT 'report_month_time' AS report, * FROM $report_month_time
    UNION ALL BY NAME SELECT 'report_holiday' AS report, * FROM $report_holiday
    UNION ALL BY NAME SELECT 'report_state_rate' AS report, *, total_deaths_2023 AS total_fatalities
        FROM $report_state_rate
    UNION ALL BY NAME SELECT 'report_yearly_trend' AS report, * FROM $report_yearly_trend
)
