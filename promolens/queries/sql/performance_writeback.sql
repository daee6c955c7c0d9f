-- The detail table with the stored figures wherever there are some.
SELECT d.* REPLACE (
    coalesce(p.targeted_sent, d.targeted_sent) AS targeted_sent,
    coalesce(p.delivery_success, d.delivery_success) AS delivery_success,
    coalesce(p.opened_displayed, d.opened_displayed) AS opened_displayed,
    coalesce(p.clicked, d.clicked) AS clicked,
    coalesce(p.clicked_non_unique, d.clicked_non_unique) AS clicked_non_unique,
    coalesce(p.delivery_failed, d.delivery_failed) AS delivery_failed,
    if(p.campaign_key IS NULL, d.source, 'interactions') AS source)
FROM campaign_detail d LEFT JOIN campaign_performance p ON p.campaign_key = d.campaign_key
