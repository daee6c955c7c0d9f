-- The logged keys that no stored campaign has.
SELECT campaign_key, CASE WHEN campaign_key IS NULL THEN 'no_key'
        WHEN '0000' || campaign_key IN (SELECT campaign_key FROM campaign_detail) THEN 'prefix_lost'
        WHEN campaign_key IN (SELECT campaign_key FROM staged_campaigns) THEN 'awaiting_publish'
        ELSE 'unknown' END AS cause,
    count(*) AS log_rows, count(DISTINCT customer_id) AS customers,
    min(ia_date) AS first_date, max(ia_date) AS last_date
FROM interactions ANTI JOIN campaign_detail USING (campaign_key) GROUP BY campaign_key
