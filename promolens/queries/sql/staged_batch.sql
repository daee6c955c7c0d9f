-- The staged campaigns whose rows all agree.
SELECT * FROM (SELECT DISTINCT * FROM staged_campaigns)
QUALIFY count(*) OVER (PARTITION BY campaign_key) = 1
