SELECT crash_id, version_no, revision_id, revised_at AS valid_from, valid_to, withdrawn, state, year, month,
       speed_limit, national_road_type, national_lga_name_2021, number_fatalities
FROM $crash_versions
