SELECT 'star' AS stage, table_name AS output_name, row_count, 1 AS written_in_run FROM $build_star_schema
UNION ALL
SELECT 'reports', report, count(found), 2
FROM unnest(['report_time_road', 'report_age_user', 'report_month_time', 'report_holiday', 'report_state_rate',
             'report_yearly_trend']) names(report)
LEFT JOIN (SELECT report, true AS found FROM $run_business_reports) USING (report)
GROUP BY report
UNION ALL
SELECT 'mining', 'mine_top_rules', count(*), 2 FROM $mine_top_rules
