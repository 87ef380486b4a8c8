SELECT (row_number() OVER (ORDER BY r.lift DESC, r.confidence DESC, antecedents, consequents))::INTEGER AS rule_rank,
       antecedents, consequents,
       round_even(round(r.support * 1000, 9), 0) / 1000 AS support,
       round_even(round(r.confidence * 1000, 9), 0) / 1000 AS confidence,
       round_even(round(r.lift * 1000, 9), 0) / 1000 AS lift
FROM (SELECT DISTINCT * EXCLUDE (combo, rule_rank) FROM $rule_sweep) r
QUALIFY rule_rank <= 50
