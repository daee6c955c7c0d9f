-- The last real line of each campaign in each report.
WITH flagged AS (
    SELECT *, coalesce(regexp_matches(lower(campaign), 'elife|pplc|ppx|early|onboard')
        OR marketing_event = 'On Boarding' OR marketing_type = 'OnBoarding', false) AS ppc
    FROM typed_lines WHERE NOT regexp_matches(lower(campaign), 'test|dry')
)
SELECT * REPLACE (CASE WHEN ppc THEN 'On Boarding' ELSE marketing_event END AS marketing_event)
FROM flagged
QUALIFY src_order = max(src_order) OVER (PARTITION BY run_date, campaign_key)
