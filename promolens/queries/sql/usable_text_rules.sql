-- The text rules in force. DuckDB's \d knows only ASCII digits, so it is spelt out.
SELECT rule_order, model, split_part(pattern, '[', 1) AS anchor,
    replace(pattern, '\d', '\p{Nd}') AS regex
FROM rule_sheet_check WHERE sheet = 'text' AND usable
