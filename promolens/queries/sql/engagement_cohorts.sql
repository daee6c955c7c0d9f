-- Customers by their first month, followed through the later ones.
WITH dated AS (
    SELECT * FROM classified_events
    WHERE customer_id IS NOT NULL AND ia_date IS NOT NULL AND (is_delivery OR is_open OR is_click)
), cohorts AS (
    SELECT customer_id, min(month) AS cohort_month,
        count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM dated WHERE is_delivery GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_offset, cohort_size,
    count(DISTINCT customer_id) FILTER (is_delivery) AS reached,
    count(DISTINCT customer_id) FILTER (NOT is_delivery) AS engaged, engaged / cohort_size AS engaged_share
FROM dated JOIN cohorts USING (customer_id) WHERE month >= cohort_month GROUP BY 1, 2, 3
