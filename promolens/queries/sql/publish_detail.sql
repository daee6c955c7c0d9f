-- The detail table after the staged batch is merged in.
WITH kept AS (
    SELECT * FROM campaign_detail WHERE source IS DISTINCT FROM 'temporary'
)
SELECT * FROM kept ANTI JOIN staged_batch USING (campaign_key)
UNION ALL BY NAME
SELECT kept.* REPLACE (b.date AS date, b.executed_date AS executed_date,
    b.campaign_end AS campaign_end, b.email_title AS email_title)
FROM kept JOIN staged_batch b USING (campaign_key)
UNION ALL BY NAME
SELECT * EXCLUDE (all_models) FROM staged_batch ANTI JOIN kept USING (campaign_key)
