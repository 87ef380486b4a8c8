-- The ranked road-user rules of each scope of an enclosing relation `baskets(scope, items)`.
WITH sets AS MATERIALIZED $frequent_sets,
splits AS (
    SELECT *, list_filter(items, lambda item: NOT prefix(item, 'road_user=')) AS conditions,
              list_filter(items, lambda item: prefix(item, 'road_user=')) AS outcome
    FROM sets
), candidates AS (
    SELECT r.scope, r.total, a.items AS antecedent, c.items[1] AS consequent,
           a.itemset AS antecedents, c.itemset AS consequents,
           r.n / r.total AS support, r.n / a.n AS confidence, r.n * r.total / (a.n * c.n) AS lift
    FROM splits r
    JOIN sets a ON (a.scope, a.items) IS NOT DISTINCT FROM (r.scope, r.conditions)
    JOIN sets c ON (c.scope, c.items) IS NOT DISTINCT FROM (r.scope, r.outcome)
    WHERE r.n * 5 >= a.n * 3 AND r.n * r.total >= a.n * c.n
)
SELECT *, (row_number() OVER (PARTITION BY scope ORDER BY lift DESC, confidence DESC, antecedents,
       consequents))::INTEGER AS rule_rank
FROM candidates
