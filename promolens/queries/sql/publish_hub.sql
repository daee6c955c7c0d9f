-- The hub after the staged batch is merged in.
SELECT * FROM campaign_hub ANTI JOIN staged_batch USING (campaign_key)
UNION ALL BY NAME
SELECT h.* REPLACE (b.date AS date, b.executed_date AS executed_date, b.campaign_end AS campaign_end,
    b.targeted_sent AS targeted_sent, b.delivery_success AS delivered,
    b.opened_displayed AS opened_displayed, b.clicked AS clicked, b.unsubscription AS unsubscription)
FROM campaign_hub h JOIN staged_batch b USING (campaign_key)
UNION ALL BY NAME
SELECT campaign_key, campaign_start, campaign_end, executed_date, campaign_id, campaign,
    campaign_category, category, market_area, channel, provider, targeted_sent,
    delivery_success AS delivered, opened_displayed, clicked, unsubscription, model, date
FROM staged_batch ANTI JOIN campaign_hub USING (campaign_key)
