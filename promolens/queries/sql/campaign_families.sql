-- The links that each link can reach, and from those each campaign's least relative.
WITH RECURSIVE steps AS (
    SELECT DISTINCT a.link AS origin, b.link
    FROM campaign_links a JOIN campaign_links b USING (campaign_key)
), reach AS (
    SELECT origin, link FROM steps
    UNION
    SELECT reach.origin, steps.link FROM reach JOIN steps ON steps.origin = reach.link
), least_keys AS (
    SELECT origin AS link, min(campaign_key) AS least_key
    FROM reach JOIN campaign_links USING (link) GROUP BY origin
), members AS (
    SELECT campaign_key, model, coalesce(min(least_key), campaign_key) AS family_key
    FROM campaign_detail LEFT JOIN campaign_links USING (campaign_key) LEFT JOIN least_keys USING (link)
    GROUP BY campaign_key, model
)
SELECT campaign_key, family_key, count(*) OVER w AS family_size,
    count(DISTINCT nullif(model, '')) OVER w AS family_models
FROM members WINDOW w AS (PARTITION BY family_key)
