-- Each delivered pair of customer and campaign, with its first delivery, open and click.
SELECT customer_id, campaign_key, min(ia_date) FILTER (is_delivery) AS delivery_date,
    min(ia_date) FILTER (is_open) AS open_date, min(ia_date) FILTER (is_click) AS click_date
FROM complete_events GROUP BY customer_id, campaign_key HAVING bool_or(is_delivery)
