-- Customers per funnel stage for every logged key, from one row per campaign and customer.
WITH customers AS (
    SELECT campaign_key, customer_id, bool_or(is_send) AS sent, bool_or(is_delivery) AS delivered,
        bool_or(is_open) AS opened, bool_or(is_bounce) AS bounced, bool_or(is_push_send) AS pushed,
        count(DISTINCT [ia_type, ia_date::VARCHAR]) FILTER (is_click) AS clicks
    FROM classified_events WHERE is_counted GROUP BY campaign_key, customer_id
)
SELECT campaign_key,
    count(customer_id) FILTER (sent) AS targeted_sent,
    count(customer_id) FILTER (delivered) AS delivery_success,
    count(customer_id) FILTER (opened) AS opened_displayed,
    count(customer_id) FILTER (clicks > 0) AS clicked,
    coalesce(sum(clicks) FILTER (customer_id IS NOT NULL), 0)::BIGINT AS clicked_non_unique,
    count(customer_id) FILTER (bounced) AS bounced,
    count(customer_id) FILTER (sent AND NOT delivered) AS undelivered,
    if(count(customer_id) FILTER (sent AND NOT pushed) = 0,
        'PUSH_OUTBOUND', 'PUSH_OUTBOUND + PUSH_DELIVERED') AS basis
FROM customers GROUP BY campaign_key
