-- The fate of every line of the current report.
WITH fates AS (
    SELECT line.src_order, typed.campaign_key, line.campaign, kept.src_order AS kept_src_order, CASE
        WHEN typed.src_order IS NULL THEN 'rejected'
        WHEN line.campaign IS NULL THEN 'no_name'
        WHEN regexp_matches(lower(line.campaign), 'test|dry') THEN 'test'
        WHEN kept.src_order = line.src_order THEN 'kept'
        ELSE 'superseded' END AS fate
    FROM campaign_report line
    LEFT JOIN report_normalize typed ON typed.src_order = line.src_order
    LEFT JOIN clean_report kept ON kept.campaign_key = typed.campaign_key
)
SELECT src_order, campaign_key, fate, kept_src_order,
    fate = 'test' AND NOT regexp_matches(lower(campaign), '(^|[^a-z])(test|dry)') AS doubtful
FROM fates
