WITH baskets AS (SELECT 1 AS scope, items FROM $default_items), rules AS MATERIALIZED $road_user_rules
SELECT antecedents, consequents, len(antecedent)::INTEGER AS condition_count, support, confidence, lift
FROM rules r
WHERE NOT EXISTS (
    FROM rules o
    WHERE o.consequent = r.consequent AND o.confidence >= r.confidence
      AND o.antecedent <> r.antecedent AND list_has_all(r.antecedent, o.antecedent)
)
