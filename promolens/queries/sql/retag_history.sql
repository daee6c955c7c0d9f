-- Stored tags against those of today's rules.
WITH compared AS (
    SELECT *, list_filter(string_split(coalesce(all_models, ''), ','), lambda m: m != '') AS fresh,
        coalesce((SELECT list(p.model) FROM campaign_products p WHERE p.campaign_key = t.campaign_key),
            []) AS held
    FROM reconciled_tags t WHERE scope = 'stored'
)
SELECT campaign_key, stored_model, model, all_models,
    stored_model IS DISTINCT FROM model AS model_changed,
    len(list_filter(fresh, lambda m: NOT list_contains(held, m))) AS models_added,
    len(list_filter(held, lambda m: NOT list_contains(fresh, m))) AS models_removed
FROM compared
