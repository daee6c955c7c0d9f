-- Response rates by the number of messages in the week before.
WITH loaded AS (
    SELECT *, (SELECT count(*) FROM delivered_messages o WHERE o.customer_id = m.customer_id
        AND m.delivery_date - o.delivery_date BETWEEN 1 AND 7) AS prior_messages
    FROM delivered_messages m
)
SELECT prior_messages, count(*) AS messages, count(DISTINCT customer_id) AS customers,
    count(open_date) AS opened, count(click_date) AS clicked,
    count(open_date) / count(*) AS open_rate, count(click_date) / count(*) AS click_rate
FROM loaded GROUP BY prior_messages
