-- The product rows of the staged batch after the review.
SELECT * FROM staged_bridge ANTI JOIN accepted_reviews USING (campaign_key)
UNION ALL
SELECT campaign_key, unnest(string_split(all_models, ','))
FROM accepted_reviews SEMI JOIN staged_batch USING (campaign_key)
