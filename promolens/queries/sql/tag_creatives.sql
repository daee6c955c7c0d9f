-- Each product of each text, placed by its first matching rule.
WITH firsts AS (
    SELECT creative_path, model, min(rule_order) AS rule_order, arg_min(pos, rule_order) AS pos
    FROM text_rule_matches GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY creative_path ORDER BY pos, rule_order))::INT AS model_rank
FROM firsts
