-- The valid lines of all reports, with standard values.
WITH stripped AS (
    SELECT * EXCLUDE (fault) REPLACE (
        regexp_replace(campaign_start, '\.0$', '') AS campaign_start,
        regexp_replace(campaign_end, '\.0$', '') AS campaign_end,
        regexp_replace(executed_date, '\.0$', '') AS executed_date,
        regexp_replace(regexp_replace(campaign_id, '\.0$', ''), '^0*([0-9]+)$', '\1') AS campaign_id,
        regexp_replace(regexp_replace(program_id, '\.0$', ''), '^0*([0-9]+)$', '\1') AS program_id,
        regexp_replace(regexp_replace(target_group_id, '\.0$', ''), '^0*([0-9]+)$', '\1')
            AS target_group_id,
        coalesce(try_cast(replace(targeted_sent, ',', '') AS BIGINT), 0) AS targeted_sent,
        coalesce(try_cast(replace(delivery_success, ',', '') AS BIGINT), 0) AS delivery_success,
        coalesce(try_cast(replace(opened_displayed, ',', '') AS BIGINT), 0) AS opened_displayed,
        coalesce(try_cast(replace(clicked, ',', '') AS BIGINT), 0) AS clicked,
        coalesce(try_cast(replace(unsubscription, ',', '') AS BIGINT), 0) AS unsubscription,
        coalesce(try_cast(replace(delivery_failed, ',', '') AS BIGINT), 0) AS delivery_failed,
        CASE market_area
            WHEN 'AUSTRALIA' THEN 'AU' WHEN 'THAILAND' THEN 'TH' WHEN 'SINGAPORE' THEN 'SG'
            WHEN 'INDONESIA' THEN 'ID' WHEN 'MALAYSIA' THEN 'MY' WHEN 'VIETNAM' THEN 'VN'
            WHEN 'PHILIPPINES' THEN 'PH' WHEN 'NEW ZEALAND' THEN 'NZ' ELSE market_area
            END AS market_area,
        regexp_replace(regexp_replace(regexp_replace(email_title,
            '\|.*\|', 'First Name', 'g'),
            '\[QC\][\s\v\x85\p{Z}]*', '', 'g'),
            'QC\][\s\v\x85\p{Z}]*', '', 'g') AS email_title)
    FROM judged_lines WHERE fault IS NULL
)
SELECT *, '0000' || campaign_id AS campaign_key, try_strptime(executed_date, '%Y%m%d')::DATE AS date
FROM stripped
