-- Each fully matched death with the items of the default feature set.
SELECT * REPLACE (
    list_filter(items, lambda item: NOT regexp_matches(item, '^(speed_category|christmas|heavy|articulated)')) AS items
)
FROM $all_items
