-- The stored tags after late reviews and the proposed rules have been written into them.
WITH stored AS (
    SELECT campaign_key, model FROM campaign_detail WHERE source IS DISTINCT FROM 'temporary'
), restated AS (
    SELECT campaign_key, 'reviewed' AS action, model AS tag, string_split(all_models, ',') AS products
    FROM accepted_reviews SEMI JOIN stored USING (campaign_key)
    UNION ALL
    SELECT campaign_key, 'retagged', new_model,
        list_filter(string_split(new_all_models, ','), lambda m: m != '')
    FROM rule_change_preview JOIN stored USING (campaign_key)
    ANTI JOIN accepted_reviews USING (campaign_key)
    WHERE origin = 'stored' AND old_model IS NOT DISTINCT FROM model
), entries AS (
    SELECT * FROM campaign_models ANTI JOIN restated USING (campaign_key)
    UNION ALL SELECT campaign_key, unnest(products) FROM restated
), bridge AS (
    SELECT campaign_key, string_agg(model, ',' ORDER BY model) AS bridge_models
    FROM entries GROUP BY campaign_key
)
SELECT campaign_key, coalesce(r.action, 'kept') AS action,
    if(r.campaign_key IS NULL, d.model, tag) AS detail_model,
    if(r.campaign_key = h.campaign_key, tag, h.model) AS hub_model, bridge_models
FROM campaign_detail d FULL JOIN campaign_hub h USING (campaign_key)
FULL JOIN bridge USING (campaign_key) LEFT JOIN restated r USING (campaign_key)
