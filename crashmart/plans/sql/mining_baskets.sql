SELECT fact_person_fatality_id, items FROM $default_items
