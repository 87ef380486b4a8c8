WITH baskets AS (SELECT 1 AS scope, items FROM $default_items)
SELECT rule_rank, antecedents, consequents, support, confidence, lift FROM $road_user_rules WHERE rule_rank <= 10
