-- The sheet rows that have a key and no rival.
SELECT * FROM (SELECT DISTINCT * FROM review_cells) WHERE campaign_key IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY campaign_key) = 1
