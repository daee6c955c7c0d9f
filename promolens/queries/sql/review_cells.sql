-- The review sheet with blank cells as null.
SELECT nullif(campaign_key, '') AS campaign_key, nullif(model, '') AS model,
    nullif(all_models, '') AS all_models
FROM review_sheet
