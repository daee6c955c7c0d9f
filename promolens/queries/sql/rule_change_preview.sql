-- The campaigns whose tags differ between today's sheets and the proposed ones.
WITH differing AS (
    SELECT scope AS origin, campaign_key, o.model AS old_model, n.model AS new_model,
        o.all_models AS old_all_models, n.all_models AS new_all_models,
        string_split(coalesce(o.all_models, '') || ',', ',') AS had,
        string_split(coalesce(n.all_models, '') || ',', ',') AS has,
        CASE WHEN o.text_list IS NOT DISTINCT FROM n.text_list THEN 'name'
            WHEN o.name_model IS NOT DISTINCT FROM n.name_model THEN 'text' ELSE 'both' END AS cause
    FROM reconciled_tags o JOIN proposed_tags n USING (scope, campaign_key)
    WHERE o.model IS DISTINCT FROM n.model OR o.all_models IS DISTINCT FROM n.all_models
)
SELECT * EXCLUDE (had, has, cause),
    (SELECT string_agg(m, ',' ORDER BY m) FROM unnest(has) u(m) WHERE m NOT IN had) AS models_added,
    (SELECT string_agg(m, ',' ORDER BY m) FROM unnest(had) u(m) WHERE m NOT IN has) AS models_removed,
    cause
FROM differing
