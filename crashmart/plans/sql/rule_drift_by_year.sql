WITH baskets AS MATERIALIZED (SELECT 1 AS scope, year, items FROM $default_items),
counted AS (
    SELECT antecedents, consequents, year, count(*) AS year_baskets,
           count(*) FILTER (list_has_all(items, antecedent)) AS antecedent_baskets,
           count(*) FILTER (list_has_all(items, antecedent) AND list_contains(items, consequent)) AS rule_baskets,
           count(*) FILTER (list_contains(items, consequent)) AS consequent_baskets
    FROM (FROM $road_user_rules WHERE rule_rank <= 10) JOIN baskets USING (scope)
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (consequent_baskets), rule_baskets / year_baskets AS support,
       rule_baskets / nullif(antecedent_baskets, 0) AS confidence,
       confidence / (nullif(consequent_baskets, 0) / year_baskets) AS lift
FROM counted
