-- The distinct counted events that have a customer, a campaign and a date.
SELECT DISTINCT * EXCLUDE (loaded_at) FROM classified_events
WHERE is_counted AND customer_id IS NOT NULL AND campaign_key IS NOT NULL AND ia_date IS NOT NULL
