WITH baskets AS (
    SELECT state AS scope, list_filter(items, lambda item: NOT prefix(item, 'state=')) AS items
    FROM $default_items WHERE state IS NOT NULL
)
SELECT scope AS state, rule_rank, antecedents, consequents, total AS state_baskets, support, confidence, lift
FROM $road_user_rules WHERE rule_rank <= 10
