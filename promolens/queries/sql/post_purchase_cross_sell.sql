-- What the owners of each product are offered.
WITH offers AS (
    SELECT *, unnest(if(len(pieces) = 0, [NULL], pieces)) AS promoted_model
    FROM tagged_report WHERE ppc AND name_model != ''
)
SELECT name_model AS owned_model, promoted_model, count(*) AS campaigns,
    count(*) FILTER (model = promoted_model) AS lead_campaigns,
    sum(delivery_success)::BIGINT AS delivery_success, sum(clicked)::BIGINT AS clicked,
    CASE WHEN sum(delivery_success) > 0 THEN sum(clicked) / sum(delivery_success) END AS click_rate
FROM offers GROUP BY name_model, promoted_model
