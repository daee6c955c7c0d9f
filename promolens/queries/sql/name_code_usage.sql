-- The codes in use, and the product that their e-mails vote for.
WITH codes AS (
    SELECT name_code, rule_order, name_model, count(*) AS campaigns,
        sum(targeted_sent)::BIGINT AS targeted_sent,
        count(*) FILTER (NOT ppc AND main_model != '') AS votes
    FROM tagged_report GROUP BY ALL
), winners AS (
    SELECT name_code, main_model AS text_model, count(*) AS text_model_votes
    FROM tagged_report WHERE NOT ppc AND main_model != '' GROUP BY name_code, main_model
    QUALIFY row_number() OVER (PARTITION BY name_code ORDER BY count(*) DESC, main_model) = 1
)
SELECT * REPLACE (coalesce(text_model_votes, 0) AS text_model_votes)
FROM codes LEFT JOIN winners USING (name_code)
