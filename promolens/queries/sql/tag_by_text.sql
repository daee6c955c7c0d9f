-- The eligible campaigns whose text mentions a product.
SELECT campaign_key, creative_path, main_model, array_to_string(text_list, ',') AS all_models
FROM tagged_report WHERE text_list IS NOT NULL
