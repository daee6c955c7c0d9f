-- The detail export of the current report.
SELECT c.* EXCLUDE (src_order, ppc), t.model, 'bo_report' AS source, 0::BIGINT AS clicked_non_unique
FROM clean_report c JOIN tag_campaigns t USING (campaign_key)
