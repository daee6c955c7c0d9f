-- The bridge export of the current report.
SELECT campaign_key, unnest(pieces) AS model FROM tagged_report
