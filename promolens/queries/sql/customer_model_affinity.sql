-- Each customer's three favourite products.
WITH affinities AS (
    SELECT customer_id, model, count(DISTINCT campaign_key) FILTER (is_click) AS clicked_campaigns,
        count(DISTINCT campaign_key) FILTER (is_open) AS opened_campaigns, max(ia_date) AS last_date
    FROM classified_events JOIN campaign_products USING (campaign_key)
    WHERE customer_id IS NOT NULL AND (is_open OR is_click) GROUP BY customer_id, model
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY clicked_campaigns DESC,
    opened_campaigns DESC, last_date DESC NULLS LAST, model))::INT AS place, * EXCLUDE (customer_id)
FROM affinities QUALIFY place <= 3
