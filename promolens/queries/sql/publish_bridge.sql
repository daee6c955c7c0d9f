-- The bridge after the staged batch is merged in.
SELECT * FROM campaign_models
UNION ALL
SELECT * FROM staged_bridge ANTI JOIN campaign_models USING (campaign_key)
