SELECT (row_number() OVER (ORDER BY min(src_row)))::INTEGER AS time_of_day_id, time_of_day
FROM $clean_crashes GROUP BY time_of_day
