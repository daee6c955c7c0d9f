-- Every rule with its first finding.
WITH typed AS (
    SELECT 'name' AS sheet, *, true AS valid FROM name_rules
    UNION ALL
    SELECT 'text', *, try(regexp_matches('', lower(pattern))) IS NOT NULL FROM text_rules
), rules AS (
    SELECT * REPLACE (lower(pattern) AS pattern), pattern AS as_typed,
        valid AND model NOT LIKE '%,%' AS usable
    FROM typed
)
SELECT sheet, rule_order, pattern, model, CASE
    WHEN model LIKE '%,%' THEN 'comma_in_model'
    WHEN NOT valid THEN 'invalid_pattern'
    WHEN pattern = '' THEN 'blank_pattern'
    WHEN sheet = 'name' AND EXISTS (SELECT 1 FROM rules o WHERE o.usable AND o.sheet = r.sheet
        AND o.pattern = r.pattern AND o.rule_order > r.rule_order) THEN 'overridden'
    WHEN sheet = 'name' AND length(pattern) != 5 THEN 'wrong_length'
    WHEN sheet = 'text' AND EXISTS (SELECT 1 FROM rules o WHERE o.usable AND o.sheet = r.sheet
        AND o.pattern = r.pattern AND o.rule_order < r.rule_order) THEN 'repeated'
    WHEN sheet = 'text' AND regexp_matches(as_typed, '\\[A-Z]') THEN 'capital_escape'
    WHEN sheet = 'text' AND starts_with(pattern, '[') THEN 'empty_anchor'
    WHEN model = '' THEN 'blank_model'
    ELSE 'ok' END AS finding, usable
FROM rules r
