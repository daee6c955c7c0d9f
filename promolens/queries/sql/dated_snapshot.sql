-- The hub before and after publishing.
SELECT DATE '2024-12-15' AS snapshot_date, * FROM campaign_hub
UNION ALL
SELECT DATE '2024-12-31', * FROM publish_hub
