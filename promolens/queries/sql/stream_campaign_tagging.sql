-- The final tags of each campaign, with the line that they rest on.
SELECT campaign_key, src_order, ppc, name_model, main_model, model, all_models FROM tagged_report
