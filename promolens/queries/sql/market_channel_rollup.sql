-- Dashboard totals at every level.
WITH sums AS (
    SELECT grouping(market_area, channel, month)::INT AS total_level, market_area, channel, month,
        count(*) AS campaigns,
        sum(coalesce(COLUMNS(['targeted_sent', 'delivery_success', 'opened_displayed', 'clicked',
            'unsubscription', 'delivery_failed']), 0))::BIGINT
    FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM dashboard_refresh)
    WHERE source IS DISTINCT FROM 'temporary' GROUP BY CUBE (market_area, channel, month)
)
SELECT *, CASE WHEN targeted_sent > 0 THEN delivery_success / targeted_sent END AS delivery_rate,
    CASE WHEN delivery_success > 0 THEN opened_displayed / delivery_success END AS open_rate,
    CASE WHEN delivery_success > 0 THEN clicked / delivery_success END AS click_rate
FROM sums WHERE campaigns > 0
