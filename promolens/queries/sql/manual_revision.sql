-- The tags of the staged batch before and after the review.
SELECT b.campaign_key, r.campaign_key IS NOT NULL AS reviewed, b.model AS old_model,
    CASE WHEN reviewed THEN r.model ELSE b.model END AS hub_model, hub_model AS detail_model
FROM staged_batch b LEFT JOIN accepted_reviews r ON r.campaign_key = b.campaign_key
