WITH deaths AS MATERIALIZED (SELECT 1 AS scope, * FROM $default_items WHERE road_user <> 'Unknown'),
baskets AS (SELECT * FROM deaths WHERE year <= 2022)
SELECT DISTINCT ON (fact_person_fatality_id) fact_person_fatality_id, road_user,
       coalesce(consequent[11:], (SELECT road_user FROM baskets GROUP BY ALL ORDER BY count(*) DESC, road_user LIMIT 1))
           AS predicted_road_user,
       antecedents, confidence
FROM (FROM deaths WHERE year > 2022) LEFT JOIN $road_user_rules ON list_has_all(items, antecedent)
ORDER BY confidence DESC, support DESC, antecedents
