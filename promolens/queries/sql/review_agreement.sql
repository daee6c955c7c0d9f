-- Automatic against reviewed tags, per product.
WITH pairs AS (
    SELECT coalesce(t.model, '') AS by_rule, coalesce(r.model, '') AS by_hand
    FROM tag_campaigns t JOIN accepted_reviews r USING (campaign_key)
), counts AS (
    SELECT nullif(tag, '') AS model, count(*) FILTER (by_rule = tag) AS automatic,
        count(*) FILTER (by_hand = tag) AS reviewed,
        count(*) FILTER (by_rule = tag AND by_hand = tag) AS agreed
    FROM (SELECT by_rule AS tag FROM pairs UNION SELECT by_hand FROM pairs), pairs GROUP BY tag
)
SELECT *, agreed / nullif(automatic, 0) AS tag_precision, agreed / nullif(reviewed, 0) AS tag_recall
FROM counts
