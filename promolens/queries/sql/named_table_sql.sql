-- Each published campaign's products, with its reported, logged and earlier clicks.
SELECT campaign_key, b.model, coalesce(b.model = h.model, false) AS is_main, h.market_area, h.channel,
    h.date, detail_source, h.clicked AS reported_clicked, performance_clicked AS logged_clicked,
    earlier.clicked AS previous_clicked
FROM publish_hub h
LEFT JOIN (SELECT DISTINCT * FROM publish_bridge WHERE model != '') b USING (campaign_key)
JOIN publish_batch USING (campaign_key)
LEFT JOIN campaign_hub earlier USING (campaign_key)
