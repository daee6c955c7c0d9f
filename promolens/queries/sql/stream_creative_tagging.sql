-- Every text with its product list, if any.
SELECT creative_path,
    nullif(regexp_extract(creative_path, '^[A-Za-z0-9]+/([A-Za-z0-9]+)\.txt$', 1), '') AS campaign_key,
    text_list[1] AS main_model, array_to_string(text_list, ',') AS all_models,
    coalesce(len(text_list), 0)::INT AS model_count
FROM creatives LEFT JOIN creative_lists USING (creative_path)
