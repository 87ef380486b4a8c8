WITH baskets AS (SELECT 1 AS scope, items FROM $default_items)
SELECT itemset, len(items)::INTEGER AS item_count, n AS basket_count, n / total AS support FROM $frequent_sets
