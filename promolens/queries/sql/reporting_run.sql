-- An overview of the tables after the revised report is published.
WITH batch AS (
    SELECT t.* REPLACE (if(r.campaign_key IS NULL, t.model, r.model) AS model,
        if(r.campaign_key IS NULL, t.pieces, string_split(r.all_models, ',')) AS pieces)
    FROM tagged_report t LEFT JOIN accepted_reviews r ON r.campaign_key = t.campaign_key
), kept AS (
    SELECT * FROM campaign_detail WHERE source IS DISTINCT FROM 'temporary'
), detail AS (
    SELECT campaign_key, if(b.campaign_key IS NULL, d.date, b.date) AS detail_date,
        if(b.campaign_key IS NULL, d.email_title, b.email_title) AS detail_email_title,
        if(d.campaign_key IS NULL, b.model, d.model) AS detail_model,
        if(d.campaign_key IS NULL, b.clicked, d.clicked) AS detail_clicked,
        if(d.campaign_key IS NULL, 'bo_report', d.source) AS detail_source
    FROM kept d FULL JOIN batch b USING (campaign_key)
), hub AS (
    SELECT campaign_key, if(b.campaign_key IS NULL, h.date, b.date) AS hub_date,
        if(h.campaign_key IS NULL, b.model, h.model) AS hub_model,
        coalesce(b.delivery_success, h.delivered) AS hub_delivered,
        coalesce(b.clicked, h.clicked) AS hub_clicked
    FROM campaign_hub h FULL JOIN batch b USING (campaign_key)
), bridge AS (
    SELECT campaign_key, string_agg(model, ',' ORDER BY model) AS bridge_models
    FROM (SELECT * FROM campaign_models UNION ALL
        SELECT campaign_key, unnest(pieces) FROM batch ANTI JOIN campaign_models USING (campaign_key))
    GROUP BY campaign_key
)
SELECT * FROM detail FULL JOIN hub USING (campaign_key) FULL JOIN bridge USING (campaign_key)
