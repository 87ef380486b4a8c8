WITH baskets AS (SELECT 1 AS scope, items FROM $default_items), sets AS MATERIALIZED $frequent_sets,
splits AS (
    SELECT n, total,
           list_filter(items, lambda item, place: (choice >> (place - 1)) % 2 = 1) AS antecedent,
           list_filter(items, lambda item, place: (choice >> (place - 1)) % 2 = 0) AS consequent
    FROM (SELECT *, unnest(range(1, (1 << len(items)) - 1)) AS choice FROM sets)
)
SELECT a.itemset AS antecedents, c.itemset AS consequents, r.n / r.total AS support, r.n / a.n AS confidence,
       r.n * r.total / (a.n * c.n) AS lift
FROM splits r JOIN sets a ON a.items = r.antecedent JOIN sets c ON c.items = r.consequent
WHERE r.n * r.total >= a.n * c.n
