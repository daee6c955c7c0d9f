-- Distinct customers per product and period.
SELECT model, coalesce(strftime(month, '%Y-%m'), 'all') AS period,
    count(DISTINCT campaign_key) AS campaigns,
    count(DISTINCT customer_id) FILTER (is_delivery) AS reached,
    count(DISTINCT customer_id) FILTER (is_open) AS opened,
    count(DISTINCT customer_id) FILTER (is_click) AS clicked
FROM complete_events JOIN campaign_products USING (campaign_key)
WHERE is_delivery OR is_open OR is_click GROUP BY model, ROLLUP (month)
