SELECT * EXCLUDE (reported_at, notes) FROM $crash_values WHERE speed_limit IS NOT NULL AND time_of_day IS NOT NULL
