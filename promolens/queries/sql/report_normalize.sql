-- The valid lines of the current report.
SELECT src_order, campaign_key, campaign_start, campaign_end, executed_date, campaign_id, campaign,
    program_id, target_group_id, campaign_category, category, product, market_area, channel,
    provider, marketing_event, marketing_type, email_title, campaign_name_2, sms_message_part,
    push_execute, targeted_sent, delivery_success, opened_displayed, clicked, unsubscription,
    delivery_failed, date
FROM typed_lines WHERE run_date IS NULL
