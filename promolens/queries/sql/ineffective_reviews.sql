-- Where stored tags differ from accepted reviews.
WITH listed AS (
    SELECT DISTINCT campaign_key,
        unnest(list_filter(string_split(all_models, ','), lambda m: m != '')) AS model
    FROM accepted_reviews SEMI JOIN campaign_models USING (campaign_key)
), held AS (
    SELECT * FROM campaign_products SEMI JOIN accepted_reviews USING (campaign_key)
)
SELECT campaign_key, 'detail' AS stored_in, d.model AS stored_model, r.model AS reviewed_model
FROM campaign_detail d JOIN accepted_reviews r USING (campaign_key)
WHERE source IS DISTINCT FROM 'temporary' AND coalesce(d.model, '') != coalesce(r.model, '')
UNION ALL
SELECT campaign_key, 'hub', h.model, r.model
FROM campaign_hub h JOIN accepted_reviews r USING (campaign_key)
WHERE coalesce(h.model, '') != coalesce(r.model, '')
UNION ALL SELECT campaign_key, 'bridge', model, NULL FROM (FROM held EXCEPT FROM listed)
UNION ALL SELECT campaign_key, 'bridge', NULL, model FROM (FROM listed EXCEPT FROM held)
