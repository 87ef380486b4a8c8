-- The crash fact with the keys and attributes of its members.
WITH records AS $clean_crashes SELECT k.*, number_fatalities FROM $keyed_records k JOIN records USING (src_row)
