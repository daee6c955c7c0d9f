-- The detail table with logged figures wherever there are some.
SELECT * FROM campaign_detail ANTI JOIN performance_upsert USING (campaign_key)
UNION ALL BY NAME
SELECT d.* EXCLUDE (campaign_key, targeted_sent, delivery_success, opened_displayed, clicked,
        clicked_non_unique, delivery_failed, source),
    p.* EXCLUDE (push_targeted_sent_event), 'interactions' AS source
FROM campaign_detail d JOIN performance_upsert p ON p.campaign_key = d.campaign_key
