-- The final tags of each campaign.
SELECT campaign_key, market_area, channel, date, ppc, name_model, main_model, model, all_models
FROM tagged_report
