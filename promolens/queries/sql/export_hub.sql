-- The hub export of the current report.
SELECT campaign_key, campaign_start, campaign_end, executed_date, campaign_id, campaign,
    campaign_category, category, market_area, channel, provider, targeted_sent, delivery_success,
    opened_displayed, clicked, unsubscription, model, date
FROM export_tagged_batch
