-- Each click with the latest delivery of its kind in the week before.
SELECT c.customer_id, c.campaign_key, c.ia_type, c.ia_date AS click_date,
    max(d.ia_date) AS delivery_date, min(c.ia_date - d.ia_date)::INT AS lag_days
FROM complete_events c LEFT JOIN complete_events d
    ON d.customer_id = c.customer_id AND d.campaign_key = c.campaign_key
    AND d.ia_type = if(c.ia_type = 'PUSH_CLICK', 'PUSH_DELIVERED', 'EMAIL_OUTBOUND')
    AND d.ia_date BETWEEN c.ia_date - 7 AND c.ia_date
WHERE c.is_click GROUP BY ALL
