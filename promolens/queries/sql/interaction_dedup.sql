-- Each counted event once.
SELECT customer_id, campaign_key, ia_type, ia_date, count(*) AS copies,
    min(loaded_at)::DATE AS first_load_date
FROM classified_events WHERE is_counted GROUP BY ALL
