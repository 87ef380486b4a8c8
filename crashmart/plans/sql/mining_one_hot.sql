WITH baskets AS $mining_baskets
SELECT fact_person_fatality_id, list_transform(vocabulary, lambda item: list_contains(items, item)) AS flags,
       len(items)::INTEGER AS item_count
FROM (SELECT *, (SELECT list_sort(list_distinct(flatten(list(items)))) FROM baskets) AS vocabulary FROM baskets)
