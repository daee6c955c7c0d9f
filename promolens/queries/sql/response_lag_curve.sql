-- Days from delivery to the first response.
WITH lags AS (
    SELECT channel, unnest(['open', 'click']) AS response,
        (unnest([open_date, click_date]) - delivery_date)::INT AS lag_days
    FROM delivered_messages JOIN campaign_detail USING (campaign_key)
)
SELECT DISTINCT *, count(*) OVER (PARTITION BY channel, response, lag_days) AS responders,
    cume_dist() OVER (PARTITION BY channel, response ORDER BY lag_days) AS cumulative_share
FROM lags WHERE lag_days >= 0
