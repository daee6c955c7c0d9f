-- Stored figures per product, market and month.
WITH sums AS (
    SELECT p.model, market_area, date_trunc('month', date)::DATE AS month, count(*) AS campaigns,
        count(*) FILTER (p.model = d.model) AS main_campaigns,
        sum(coalesce(COLUMNS(['targeted_sent', 'delivery_success', 'opened_displayed', 'clicked',
            'unsubscription']), 0))::BIGINT
    FROM campaign_detail d JOIN campaign_products p USING (campaign_key)
    WHERE source IS DISTINCT FROM 'temporary' GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN delivery_success > 0 THEN opened_displayed / delivery_success END AS open_rate,
    CASE WHEN delivery_success > 0 THEN clicked / delivery_success END AS click_rate
FROM sums
