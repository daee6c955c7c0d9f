-- Pairs of products that share a campaign.
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY model) AS campaigns FROM campaign_products
), pairs AS (
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS together,
        a.campaigns AS campaigns_a, b.campaigns AS campaigns_b
    FROM sized a JOIN sized b USING (campaign_key) WHERE a.model < b.model GROUP BY ALL
)
SELECT *, together * (SELECT count(DISTINCT campaign_key) FROM sized) / (campaigns_a * campaigns_b) AS lift
FROM pairs
