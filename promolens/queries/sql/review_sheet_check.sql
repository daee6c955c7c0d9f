-- The state of each key on the review sheet.
WITH per_key AS (
    SELECT campaign_key, count(*) AS sheet_rows, count(DISTINCT [model, all_models]) AS versions,
        min(model) AS model, string_split(coalesce(min(all_models), ''), ',') AS pieces
    FROM review_cells GROUP BY campaign_key
), judged AS (
    SELECT *, CASE WHEN campaign_key IS NULL THEN 'no_key' WHEN versions > 1 THEN 'conflict'
        WHEN campaign_key IN (SELECT campaign_key FROM clean_report
            UNION SELECT campaign_key FROM staged_campaigns) THEN 'accepted'
        ELSE 'unknown_key' END AS status,
        (SELECT coalesce(list(model), []) FROM rule_sheet_check) AS known
    FROM per_key
)
SELECT campaign_key, sheet_rows, versions, status,
    CASE WHEN status = 'accepted' THEN model IS NOT NULL AND NOT list_contains(pieces, model)
        END AS model_unlisted,
    CASE WHEN status = 'accepted' THEN len(list_filter(list_distinct(list_append(pieces, model)),
        lambda m: m != '' AND NOT list_contains(known, m))) END AS unknown_models
FROM judged
