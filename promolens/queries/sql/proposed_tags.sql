-- The reported and the stored campaigns, tagged under the proposed sheets. DuckDB's classes know
-- only ASCII, so they are spelt out.
WITH rules AS (
    SELECT rule_order, model, split_part(lower(pattern), '[', 1) AS anchor,
        replace(regexp_replace(replace(lower(pattern), '\d', '\p{Nd}'),
            '(\[[^\]]*)\\s', '\1\\p{Z}\\t-\\r', 'g'), '\s', '[\p{Z}\t-\r]') AS regex
    FROM proposed_text_rules WHERE model NOT LIKE '%,%'
), firsts AS (
    SELECT creative_path, model, min(rule_order) AS first_rule, arg_min(
        CASE WHEN contains(text, anchor) THEN strpos(text, anchor) - 1
            ELSE length(regexp_extract(text, '^((?s:.*?))(?:' || regex || ')', 1)) END,
        rule_order) AS pos
    FROM normalized_creatives JOIN rules ON try(regexp_matches(text, regex)) GROUP BY ALL
), lists AS (
    SELECT creative_path, list(model ORDER BY pos, first_rule) AS listed FROM firsts GROUP BY ALL
), codes AS (
    SELECT lower(pattern) AS name_code, arg_max(model, rule_order) AS coded
    FROM proposed_name_rules WHERE model NOT LIKE '%,%' GROUP BY ALL
), struck AS (
    SELECT scope, campaign_key, ppc, coded, CASE WHEN eligible THEN listed END AS found,
        list_filter(found, lambda m: NOT ppc OR m IS DISTINCT FROM coded) AS offered
    FROM reconciled_tags LEFT JOIN codes USING (name_code) LEFT JOIN lists USING (creative_path)
    WHERE scope IN ('report', 'stored')
), chosen AS (
    SELECT *, CASE WHEN len(offered) > 0 THEN array_to_string(offered, ',') END AS joined,
        CASE WHEN coded IS NULL OR ppc THEN offered[1] ELSE coded END AS model
    FROM struck
)
SELECT scope, campaign_key, coded AS name_model, found AS text_list, model,
    CASE WHEN joined IS NULL THEN model WHEN contains(joined, model) THEN joined
        ELSE model || ',' || joined END AS all_models
FROM chosen
