-- Delays and replays per event day.
WITH delays AS (
    SELECT ia_date, count(*) AS copies, min(loaded_at)::DATE - ia_date AS delay
    FROM interactions WHERE ia_date IS NOT NULL GROUP BY customer_id, campaign_key, ia_type, ia_date
)
SELECT ia_date, count(*) AS events, (sum(copies) - count(*))::BIGINT AS replays,
    count(*) FILTER (delay < 0) AS dated_ahead, count(*) FILTER (delay BETWEEN 0 AND 1) AS on_time,
    count(*) FILTER (delay BETWEEN 2 AND 5) AS late, count(*) FILTER (delay > 5) AS very_late,
    max(delay)::INT AS max_delay
FROM delays GROUP BY ia_date
