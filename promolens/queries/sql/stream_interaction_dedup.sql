-- The clean event table.
SELECT customer_id, campaign_key, ia_type, ia_date FROM complete_events
