-- Doubtful tags, numbered within each market.
WITH judged AS (
    SELECT campaign_key, market_area, CASE
        WHEN model IS NULL THEN 'untagged'
        WHEN model = '' THEN 'blank'
        WHEN NOT list_contains(pieces, model) THEN 'unlisted'
        WHEN NOT ppc AND name_model IS NOT NULL AND text_list IS NOT NULL
            AND NOT list_contains(text_list, name_model) THEN 'name_text_conflict'
        END AS reason, model, main_model, targeted_sent
    FROM tagged_report
)
SELECT *, row_number() OVER (PARTITION BY market_area ORDER BY targeted_sent DESC, campaign_key) AS priority
FROM judged WHERE reason IS NOT NULL
