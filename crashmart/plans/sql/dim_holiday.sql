SELECT (row_number() OVER (ORDER BY min(src_row)))::INTEGER AS holiday_id, christmas_period, easter_period
FROM $clean_crashes GROUP BY christmas_period, easter_period
