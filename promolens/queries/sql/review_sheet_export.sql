-- The review sheet's main columns as text, blank cells as null.
SELECT campaign_key, nullif(campaign, '') AS campaign, nullif(email_title, '') AS email_title,
    nullif(market_area, '') AS market_area, targeted_sent::VARCHAR AS targeted_sent,
    date::VARCHAR AS date, ppc::INT::VARCHAR AS ppc, creative_path,
    nullif(main_model, '') AS main_model, nullif(model, '') AS model,
    nullif(all_models, '') AS all_models
FROM tagged_report
