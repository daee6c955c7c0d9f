-- Each way in which the stored tables disagree about a campaign.
WITH detail AS (
    SELECT * FROM campaign_detail WHERE source IS DISTINCT FROM 'temporary'
)
SELECT campaign_key, 'missing_in_hub' AS finding FROM detail ANTI JOIN campaign_hub USING (campaign_key)
UNION SELECT campaign_key, 'missing_in_detail' FROM campaign_hub ANTI JOIN detail USING (campaign_key)
UNION SELECT campaign_key, 'model_differs' FROM detail d JOIN campaign_hub h USING (campaign_key)
    WHERE d.model IS DISTINCT FROM h.model
UNION SELECT campaign_key, 'date_differs' FROM detail d JOIN campaign_hub h USING (campaign_key)
    WHERE d.date IS DISTINCT FROM h.date
UNION SELECT campaign_key, 'model_not_in_bridge'
    FROM detail ANTI JOIN campaign_models USING (campaign_key, model) WHERE model != ''
UNION SELECT campaign_key, 'bridge_orphan' FROM campaign_models ANTI JOIN detail USING (campaign_key)
UNION SELECT campaign_key, 'bridge_repeats' FROM campaign_models
    GROUP BY campaign_key, model HAVING count(*) > 1
UNION SELECT campaign_key, 'performance_orphan'
    FROM campaign_performance ANTI JOIN detail USING (campaign_key)
UNION SELECT campaign_key, 'performance_missing'
    FROM detail ANTI JOIN campaign_performance USING (campaign_key) WHERE source = 'interactions'
