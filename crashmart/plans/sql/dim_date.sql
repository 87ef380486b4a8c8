SELECT (row_number() OVER (ORDER BY year NULLS LAST, month NULLS LAST, dayweek NULLS LAST))::INTEGER AS date_id,
       year, month, (floor((month::BIGINT - 1) / 3) + 1)::INTEGER AS quarter,
       dayweek AS day_of_week_name, day_of_week AS day_type
FROM $clean_crashes GROUP BY year, month, dayweek, day_of_week
