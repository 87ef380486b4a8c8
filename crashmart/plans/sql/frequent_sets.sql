-- The itemsets in 2% of the baskets of each scope of an enclosing relation `baskets(scope, items)`.
-- A set grows by one later item at a time, and carries a bit for each basket that holds it.
WITH RECURSIVE held AS (
    SELECT scope, total, id, unnest(items) AS item
    FROM (SELECT *, row_number() OVER (PARTITION BY scope) AS id, count(*) OVER (PARTITION BY scope) AS total
        FROM baskets)
), spaced AS (
    SELECT *, id - lag(id, 1, 0) OVER (PARTITION BY scope, item ORDER BY id) - 1 AS gap FROM held
), singles AS MATERIALIZED (
    SELECT scope, total, item, rpad(string_agg(repeat('0', gap) || '1', '' ORDER BY id), total::INTEGER, '0')::BIT
           AS holders
    FROM spaced GROUP BY scope, total, item HAVING count(*) * 50 >= total
), grown AS (
    SELECT scope, total, [item] AS items, holders FROM singles
    UNION ALL
    SELECT g.scope, g.total, list_append(g.items, s.item), g.holders & s.holders
    FROM grown g JOIN singles s ON s.scope = g.scope AND s.item > g.items[-1]
    WHERE CASE WHEN s.scope = g.scope THEN bit_count(g.holders & s.holders) * 50 >= g.total END
)
SELECT scope, total, items, bit_count(holders) AS n, '{' || array_to_string(items, ', ') || '}' AS itemset FROM grown
