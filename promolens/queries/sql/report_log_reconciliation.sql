-- Reported against logged figures.
WITH measures AS (
    SELECT campaign_key,
        unnest(['targeted_sent', 'delivery_success', 'opened_displayed', 'clicked']) AS measure,
        unnest([h.targeted_sent, h.delivered, h.opened_displayed, h.clicked]) AS reported,
        unnest([k.targeted_sent, k.delivery_success, k.opened_displayed, k.clicked]) AS logged
    FROM campaign_kpis k JOIN campaign_hub h USING (campaign_key)
)
SELECT *, logged - reported AS gap, CASE WHEN reported > 0 THEN gap / reported END AS relative_gap,
    coalesce(10 * abs(gap)::HUGEINT > reported, true) AS mismatch
FROM measures
