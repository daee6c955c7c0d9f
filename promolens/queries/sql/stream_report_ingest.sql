-- The latest clean record of each campaign in the backlog.
SELECT campaign_key, run_date, file_path, record_no, campaign, market_area, channel,
    marketing_event, email_title, targeted_sent, delivery_success, opened_displayed, clicked,
    unsubscription, delivery_failed, date, ppc
FROM reported_campaigns WHERE run_date IS NOT NULL
QUALIFY run_date = max(run_date) OVER (PARTITION BY campaign_key)
