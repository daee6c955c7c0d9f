-- What publishing would do to each staged campaign.
WITH counted AS (
    SELECT campaign_key, count(*) AS staged_rows, count(DISTINCT s) AS versions
    FROM staged_campaigns s GROUP BY campaign_key
)
SELECT c.*,
    CASE WHEN versions > 1 THEN 'quarantine' WHEN d.campaign_key IS NULL THEN 'insert'
        WHEN d.source = 'temporary' THEN 'replace'
        WHEN c.campaign_key IN (SELECT campaign_key FROM (FROM publish_detail EXCEPT FROM campaign_detail))
        THEN 'update' ELSE 'none' END AS detail_action,
    CASE WHEN versions > 1 THEN 'quarantine'
        WHEN c.campaign_key NOT IN (SELECT campaign_key FROM campaign_hub) THEN 'insert'
        WHEN c.campaign_key IN (SELECT campaign_key FROM (FROM publish_hub EXCEPT FROM campaign_hub))
        THEN 'update' ELSE 'none' END AS hub_action,
    CASE WHEN versions > 1 THEN 'quarantine'
        WHEN c.campaign_key IN (SELECT campaign_key FROM (FROM publish_bridge EXCEPT FROM campaign_models))
        THEN 'insert' ELSE 'none' END AS bridge_action
FROM counted c LEFT JOIN campaign_detail d ON d.campaign_key = c.campaign_key
