-- Tags with all their intermediate values, for four sets of campaigns: the current 'report', the
-- same with 'no_lookback', the 'stored' campaigns and the 'backlog'.
WITH campaigns AS (
    SELECT 'report' AS scope, *, coalesce(date > DATE '2024-12-10', true) AS recent FROM clean_report
    UNION ALL BY NAME
    SELECT 'no_lookback' AS scope, *, true AS recent FROM clean_report
    UNION ALL BY NAME
    SELECT 'stored' AS scope, * EXCLUDE (model), model AS stored_model, true AS recent,
        coalesce(regexp_matches(lower(campaign), 'elife|pplc|ppx|early|onboard')
            OR marketing_event = 'On Boarding' OR marketing_type = 'OnBoarding', false) AS ppc
    FROM campaign_detail WHERE campaign IS NOT NULL AND source IS DISTINCT FROM 'temporary'
    UNION ALL BY NAME
    SELECT 'backlog' AS scope, *, coalesce(
        date > (SELECT max(f.run_date) - 5 FROM report_files f WHERE f.run_date < r.run_date),
        true) AS recent
    FROM reported_campaigns r WHERE run_date IS NOT NULL
), located AS (
    SELECT *, lower(substr(campaign || coalesce(product, 'nan'), 3, 5)) AS name_code,
        lower(market_area) || '/' || campaign_key || '.txt' AS creative_path,
        coalesce(channel = 'EMAIL' AND recent, false) AS eligible
    FROM campaigns
), codes AS (
    SELECT lower(pattern) AS name_code, max(rule_order) AS rule_order,
        arg_max(model, rule_order) AS name_model
    FROM name_rules WHERE model NOT LIKE '%,%' GROUP BY ALL
), tagged AS (
    SELECT * REPLACE (CASE WHEN eligible THEN text_list END AS text_list)
    FROM located LEFT JOIN codes USING (name_code) LEFT JOIN creative_lists USING (creative_path)
), struck AS (
    SELECT *, text_list[1] AS main_model,
        list_filter(text_list, lambda m: NOT ppc OR m IS DISTINCT FROM name_model) AS offered
    FROM tagged
), chosen AS (
    SELECT *, CASE WHEN len(offered) > 0 THEN array_to_string(offered, ',') END AS joined,
        CASE WHEN name_model IS NULL THEN main_model WHEN ppc THEN offered[1] ELSE name_model
            END AS model
    FROM struck
)
SELECT *, CASE WHEN joined IS NULL THEN model WHEN contains(joined, model) THEN joined
    ELSE model || ',' || joined END AS all_models
FROM chosen
