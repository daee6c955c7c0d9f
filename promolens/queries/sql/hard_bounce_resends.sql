-- Customers with a hard bounce, and what they were sent afterwards.
WITH bounced AS (
    SELECT customer_id, min(ia_date) AS first_bounce, max(ia_date) AS last_bounce FROM interactions
    WHERE ia_type = 'EMAIL_BOUNCE_HARD' AND customer_id IS NOT NULL AND ia_date IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
    (SELECT count(DISTINCT campaign_key) FROM classified_events e WHERE e.customer_id = b.customer_id
        AND (is_bounce OR ia_type = 'EMAIL_OUTBOUND') AND ia_date > first_bounce) AS campaigns_after,
    NOT EXISTS (SELECT 1 FROM interactions e WHERE e.customer_id = b.customer_id
        AND ia_type = 'EMAIL_OPENED' AND ia_date > last_bounce) AS suppress
FROM bounced b
