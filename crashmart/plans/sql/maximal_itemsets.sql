WITH baskets AS (SELECT 1 AS scope, items FROM $default_items), sets AS MATERIALIZED $frequent_sets
SELECT itemset, len(items)::INTEGER AS item_count, n AS basket_count, n / total AS support
FROM sets
WHERE items NOT IN (SELECT unnest(list_transform(items, lambda item, at_: items[:at_ - 1] || items[at_ + 1:]))
    FROM sets)
