-- An overview of all tables after the five publishing steps.
WITH fresh AS (
    SELECT campaign_key, targeted_sent, clicked FROM funnel_counts
    WHERE campaign_key IN (SELECT campaign_key FROM publish_detail WHERE date >= DATE '2024-08-31')
), performance AS (
    SELECT campaign_key, targeted_sent, clicked
    FROM campaign_performance ANTI JOIN fresh USING (campaign_key)
    UNION ALL SELECT * FROM fresh
), bridge AS (
    SELECT campaign_key, string_agg(model, ',' ORDER BY model) AS bridge_models
    FROM publish_bridge GROUP BY campaign_key
)
SELECT campaign_key, d.date AS detail_date, d.email_title AS detail_email_title,
    d.model AS detail_model, if(d.campaign_key = p.campaign_key, p.clicked, d.clicked) AS detail_clicked,
    if(d.campaign_key = p.campaign_key, 'interactions', d.source) AS detail_source,
    h.date AS hub_date, h.model AS hub_model, h.delivered AS hub_delivered, h.clicked AS hub_clicked,
    bridge_models, p.targeted_sent AS performance_targeted_sent, p.clicked AS performance_clicked,
    h.campaign_key IS NOT NULL AS in_snapshot
FROM publish_detail d FULL JOIN publish_hub h USING (campaign_key)
FULL JOIN bridge USING (campaign_key) FULL JOIN performance p USING (campaign_key)
