-- The person fact with the keys and attributes of its members, all null where no member matches.
WITH records AS $clean_fatalities
SELECT row_number() OVER (ORDER BY src_row) AS fact_person_fatality_id, k.*, p.*, records.year AS own_year
FROM $keyed_records k JOIN records USING (src_row) JOIN $dim_person p USING (age, gender, road_user)
