-- The texts at paths that no campaign has.
WITH claims AS (
    SELECT campaign_key, lower(market_area) || '/' || campaign_key || '.txt' AS path
    FROM (SELECT campaign_key, market_area FROM campaign_detail
        UNION SELECT campaign_key, market_area FROM staged_campaigns
        UNION SELECT campaign_key, market_area FROM report_normalize
        WHERE NOT regexp_matches(lower(campaign), 'test|dry'))
), unclaimed AS (
    SELECT creative_path,
        nullif(regexp_extract(creative_path, '^[A-Za-z0-9]+/([A-Za-z0-9]+)\.txt$', 1), '') AS campaign_key
    FROM creatives ANTI JOIN claims ON path = creative_path
)
SELECT creative_path, u.campaign_key, CASE
        WHEN u.campaign_key IS NULL THEN 'irregular_path'
        WHEN count(path) > 0 THEN 'wrong_folder'
        WHEN count(c.campaign_key) > 0 THEN 'no_market'
        ELSE 'unknown_campaign' END AS cause,
    min(path) AS expected_path
FROM unclaimed u LEFT JOIN claims c ON c.campaign_key = u.campaign_key
GROUP BY creative_path, u.campaign_key
