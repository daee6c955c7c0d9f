-- How often each rule matches and decides.
WITH hits AS (
    SELECT *, count(*) OVER (PARTITION BY creative_path, model) AS peers FROM text_rule_matches
)
SELECT r.rule_order, r.model, count(h.creative_path) AS matched,
    count(*) FILTER (NOT anchor_found) AS anchor_missing, count(model_rank) AS deciding,
    count(*) FILTER (model_rank = 1) AS main, count(*) FILTER (peers = 1) AS sole
FROM usable_text_rules r
LEFT JOIN hits h ON h.rule_order = r.rule_order
LEFT JOIN tag_creatives t ON t.rule_order = r.rule_order AND t.creative_path = h.creative_path
GROUP BY r.rule_order, r.model
