-- The figures of the campaigns of the last four months.
SELECT * FROM stored_campaign_kpis
WHERE campaign_key IN (SELECT campaign_key FROM campaign_detail WHERE date >= DATE '2024-08-31')
