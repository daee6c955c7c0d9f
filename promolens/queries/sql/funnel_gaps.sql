-- Customers whose events break the funnel order.
WITH pairs AS (
    SELECT campaign_key, bool_or(is_delivery) AS delivered, bool_or(is_bounce) AS bounced,
        bool_or(is_open) AS opened, bool_or(is_click) AS clicked,
        min(ia_date) FILTER (is_open OR is_click) < min(ia_date) FILTER (is_delivery) AS too_soon
    FROM classified_events
    WHERE is_counted AND NOT is_push_send AND customer_id IS NOT NULL AND campaign_key IS NOT NULL
    GROUP BY campaign_key, customer_id
)
SELECT campaign_key, count(*) AS customers,
    count(*) FILTER (clicked AND NOT opened) AS click_without_open,
    count(*) FILTER ((clicked OR opened) AND NOT delivered) AS response_without_delivery,
    count(*) FILTER (delivered AND bounced) AS delivered_and_bounced,
    count(*) FILTER (too_soon) AS response_before_delivery
FROM pairs GROUP BY campaign_key
