-- Eligible campaigns without a usable text.
SELECT campaign_key, creative_path,
    CASE WHEN market_area IS NULL THEN 'no_market' WHEN text IS NULL THEN 'absent' ELSE 'empty'
        END AS reason,
    (SELECT min(o.creative_path) FROM creatives o WHERE o.text != ''
        AND string_split(o.creative_path, '/')[-1] = campaign_key || '.txt') AS found_at
FROM (SELECT *, lower(market_area) || '/' || campaign_key || '.txt' AS creative_path FROM clean_report)
LEFT JOIN creatives USING (creative_path)
WHERE channel = 'EMAIL' AND coalesce(date > DATE '2024-12-10', true) AND coalesce(text, '') = ''
