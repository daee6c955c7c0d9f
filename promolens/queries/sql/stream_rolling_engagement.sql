-- Event counts in the seven-day window that ends on each day.
SELECT market_area, channel, ia_date + days_on::INT AS window_end,
    count(*) FILTER (is_delivery) AS deliveries, count(*) FILTER (is_open) AS opens,
    count(*) FILTER (is_click) AS clicks
FROM complete_events JOIN campaign_detail USING (campaign_key), range(7) AS week(days_on)
WHERE is_delivery OR is_open OR is_click GROUP BY 1, 2, 3
