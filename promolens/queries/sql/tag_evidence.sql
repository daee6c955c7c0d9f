-- The rules behind each listed product, and forty characters on either side of its position.
SELECT campaign_key, piece AS model, piece = c.model AS is_main,
    CASE WHEN piece = name_model THEN c.rule_order END AS name_rule, t.rule_order AS text_rule,
    text[greatest(pos - 39, 1):pos + 40] AS excerpt
FROM (SELECT *, unnest(pieces) AS piece FROM tagged_report) c
LEFT JOIN tag_creatives t ON c.eligible AND t.creative_path = c.creative_path AND t.model = piece
LEFT JOIN normalized_creatives n ON n.creative_path = t.creative_path
