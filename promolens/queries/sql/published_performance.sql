-- The performance table after all five publishing steps.
WITH fresh AS (
    SELECT f.* EXCLUDE (bounced, undelivered, basis),
        if(channel = 'EMAIL', bounced, undelivered) AS delivery_failed,
        if(channel = 'EMAIL', NULL, basis) AS push_targeted_sent_event
    FROM funnel_counts f JOIN publish_detail USING (campaign_key) WHERE date >= DATE '2024-08-31'
)
SELECT * FROM campaign_performance ANTI JOIN fresh USING (campaign_key)
UNION ALL BY NAME
SELECT * FROM fresh
