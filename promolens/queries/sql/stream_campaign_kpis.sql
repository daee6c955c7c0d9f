-- The stream must end where the batch job does.
SELECT * FROM campaign_kpis
