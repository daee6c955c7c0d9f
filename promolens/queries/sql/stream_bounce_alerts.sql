-- Campaign days with at least twenty addressees, a tenth of whom bounced.
SELECT campaign_key, ia_date, count(DISTINCT customer_id) AS targeted,
    count(DISTINCT customer_id) FILTER (is_bounce) AS bounced,
    count(DISTINCT customer_id) FILTER (ia_type = 'EMAIL_BOUNCE_HARD') AS hard_bounced,
    bounced / targeted AS bounce_rate
FROM complete_events WHERE is_bounce OR ia_type = 'EMAIL_OUTBOUND'
GROUP BY campaign_key, ia_date HAVING targeted >= 20 AND 10 * bounced >= targeted
