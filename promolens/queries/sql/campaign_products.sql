-- The distinct, non-blank rows of the stored bridge.
SELECT DISTINCT campaign_key, model FROM campaign_models WHERE model != ''
