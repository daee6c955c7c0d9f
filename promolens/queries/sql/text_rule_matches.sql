-- Every text against every rule.
SELECT creative_path, rule_order, model, anchor, contains(text, anchor) AS anchor_found,
    CASE WHEN contains(text, anchor) THEN strpos(text, anchor) - 1
        ELSE length(regexp_extract(text, '^((?s:.*?))(?:' || regex || ')', 1)) END AS pos
FROM normalized_creatives JOIN usable_text_rules ON try(regexp_matches(text, regex))
