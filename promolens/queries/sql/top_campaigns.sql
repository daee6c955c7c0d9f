-- The ten best click rates of each market and channel.
SELECT campaign_key, market_area, channel,
    (row_number() OVER (PARTITION BY market_area, channel
        ORDER BY k.clicked / k.delivery_success DESC, k.delivery_success DESC, campaign_key))::INT AS place,
    model, k.delivery_success, k.clicked, k.clicked / k.delivery_success AS click_rate
FROM campaign_kpis k JOIN campaign_detail USING (campaign_key)
WHERE k.delivery_success >= 30 QUALIFY place <= 10
