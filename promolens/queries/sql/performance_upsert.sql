-- The performance table with recent figures recomputed.
SELECT * FROM campaign_performance ANTI JOIN campaign_kpis USING (campaign_key)
UNION ALL BY NAME
SELECT * FROM campaign_kpis
