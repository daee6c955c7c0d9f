-- Tags for which no rule of the product matches at the start of a word.
WITH cleared AS (
    SELECT creative_path, m.model
    FROM text_rule_matches m JOIN usable_text_rules USING (rule_order)
    JOIN normalized_creatives USING (creative_path)
    GROUP BY creative_path, m.model
    HAVING bool_or(regexp_matches(text, '(?:^|[^\p{L}\p{N}])(?:' || regex || ')'))
)
SELECT * FROM tag_creatives ANTI JOIN cleared USING (creative_path, model)
