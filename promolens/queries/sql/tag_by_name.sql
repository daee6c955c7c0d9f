-- The code in each name and its winning rule.
SELECT campaign_key, name_code, rule_order, name_model FROM tagged_report
