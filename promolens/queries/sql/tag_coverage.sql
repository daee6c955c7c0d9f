-- How the campaigns of each market and channel got their tag.
SELECT market_area, channel, count(*) AS campaigns,
    count(*) FILTER (model != '' AND name_model IS NOT NULL AND NOT ppc) AS by_name,
    count(*) FILTER (model != '' AND (name_model IS NULL OR ppc)) AS by_text,
    count(*) FILTER (model IS NULL OR model = '') AS untagged,
    count(*) FILTER (len(pieces) >= 2) AS multi_model,
    sum(targeted_sent)::BIGINT AS targeted_sent,
    coalesce(sum(targeted_sent) FILTER (model != ''), 0) / nullif(sum(targeted_sent), 0)
        AS tagged_send_share
FROM tagged_report GROUP BY market_area, channel
