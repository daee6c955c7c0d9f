-- The performance table with the campaigns that gained events recomputed.
WITH touched AS (
    SELECT * FROM stored_campaign_kpis WHERE campaign_key IN (
        SELECT campaign_key FROM classified_events WHERE is_counted AND loaded_at > TIMESTAMP '2024-12-15')
)
SELECT *, false AS refreshed FROM campaign_performance ANTI JOIN touched USING (campaign_key)
UNION ALL BY NAME
SELECT *, true AS refreshed FROM touched
