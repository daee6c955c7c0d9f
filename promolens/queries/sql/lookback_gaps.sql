-- Unpublished e-mail campaigns that are too old for text tags.
SELECT campaign_key, t.date, (DATE '2024-12-15' - t.date + 1)::INT AS lookback_needed,
    t.model, t.all_models, f.model AS full_model, f.all_models AS full_all_models
FROM tagged_report t JOIN reconciled_tags f USING (campaign_key)
WHERE f.scope = 'no_lookback' AND t.channel = 'EMAIL' AND t.date <= DATE '2024-12-10'
    AND campaign_key NOT IN (
        SELECT campaign_key FROM campaign_detail WHERE source IS DISTINCT FROM 'temporary')
