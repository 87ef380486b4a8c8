WITH combos AS (
    SELECT speed || '_' || holiday || '_' || vehicle AS combo,
           '^(gender|age|road|time|crash|day|state|speed_' || speed || '|' || holiday || '|' || vehicle || ')'
               AS pattern
    FROM unnest(['limit', 'category']) s(speed), unnest(['easter', 'christmas']) h(holiday),
         unnest(['bus', 'heavy', 'articulated']) v(vehicle)
), deaths AS MATERIALIZED $all_items,
offered AS (
    SELECT combo, item FROM (SELECT DISTINCT unnest(items) AS item FROM deaths) JOIN combos
           ON regexp_matches(item, pattern)
), baskets AS (
    SELECT combo AS scope, list(item) AS items
    FROM (SELECT fact_person_fatality_id, unnest(items) AS item FROM deaths) JOIN offered USING (item)
    GROUP BY combo, fact_person_fatality_id
)
SELECT scope AS combo, rule_rank, antecedents, consequents, support, confidence, lift FROM $road_user_rules
       WHERE rule_rank <= 50
