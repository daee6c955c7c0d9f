-- The product rows of the staged batch.
SELECT campaign_key, unnest(list_filter(string_split(all_models, ','), lambda m: m != '')) AS model
FROM staged_batch
