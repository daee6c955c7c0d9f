-- One row per real campaign of the current report.
SELECT campaign_key, src_order, campaign_start, campaign_end, executed_date, campaign_id, campaign,
    program_id, target_group_id, campaign_category, category, product, market_area, channel,
    provider, marketing_event, marketing_type, email_title, targeted_sent, delivery_success,
    opened_displayed, clicked, unsubscription, delivery_failed, date, ppc
FROM reported_campaigns WHERE run_date IS NULL
