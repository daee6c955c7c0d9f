-- Each text tagged anew without each rule that matches it.
WITH firsts AS (
    SELECT gone.rule_order AS removed, creative_path, kept.model,
        min(kept.rule_order) AS first_rule, arg_min(kept.pos, kept.rule_order) AS first_pos
    FROM text_rule_matches gone JOIN text_rule_matches kept USING (creative_path)
    WHERE kept.rule_order != gone.rule_order GROUP BY ALL
), lists AS (
    SELECT removed AS rule_order, creative_path, list(model ORDER BY first_pos, first_rule) AS remaining
    FROM firsts GROUP BY ALL
), compared AS (
    SELECT rule_order, text_list, coalesce(remaining, []) AS remaining
    FROM text_rule_matches JOIN creative_lists USING (creative_path)
    LEFT JOIN lists USING (creative_path, rule_order)
)
SELECT rule_order, model, count(*) FILTER (text_list != remaining) AS lists_changed,
    count(*) FILTER (NOT list_contains(remaining, model)) AS model_lost,
    count(*) FILTER (text_list[1] IS DISTINCT FROM remaining[1]) AS main_changed,
    count(*) FILTER (len(remaining) = 0) AS left_untagged
FROM usable_text_rules LEFT JOIN compared USING (rule_order) GROUP BY rule_order, model
