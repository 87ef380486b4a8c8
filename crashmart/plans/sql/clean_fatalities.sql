SELECT * EXCLUDE (reported_at, notes)
FROM $person_values
WHERE speed_limit IS NOT NULL AND age IS NOT NULL AND time_of_day IS NOT NULL
