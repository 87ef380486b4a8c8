SELECT DISTINCT ON (crash_id) * FROM $clean_crashes WHERE crash_id IS NOT NULL ORDER BY src_row DESC
