-- Where the published tables differ from the given ones, found cell by cell.
WITH detail AS (
    SELECT * FROM publish_detail ANTI JOIN published_performance USING (campaign_key)
    UNION ALL BY NAME
    SELECT d.* EXCLUDE (campaign_key, targeted_sent, delivery_success, opened_displayed, clicked,
            clicked_non_unique, delivery_failed, source),
        p.* EXCLUDE (push_targeted_sent_event), 'interactions' AS source
    FROM publish_detail d JOIN published_performance p ON p.campaign_key = d.campaign_key
), states AS (
    SELECT 'detail' AS table_name, true AS published, * FROM detail
    UNION ALL BY NAME SELECT 'detail' AS table_name, false AS published, * FROM campaign_detail
    UNION ALL BY NAME SELECT 'hub' AS table_name, true AS published, * FROM publish_hub
    UNION ALL BY NAME SELECT 'hub' AS table_name, false AS published, * FROM campaign_hub
    UNION ALL BY NAME SELECT 'bridge' AS table_name, true AS published, * FROM publish_bridge
    UNION ALL BY NAME SELECT 'bridge' AS table_name, false AS published, * FROM campaign_models
    UNION ALL BY NAME
    SELECT 'performance' AS table_name, true AS published, * FROM published_performance
    UNION ALL BY NAME
    SELECT 'performance' AS table_name, false AS published, * FROM campaign_performance
), cells AS (
    UNPIVOT (SELECT table_name, published, campaign_key,
        coalesce('=' || COLUMNS(* EXCLUDE (table_name, published, campaign_key))::VARCHAR, 'null')
        FROM states)
    ON COLUMNS(* EXCLUDE (table_name, published, campaign_key)) INTO NAME name VALUE cell
), compared AS (
    SELECT table_name, campaign_key, name, count(*) FILTER (published) AS rows_published,
        count(*) FILTER (NOT published) AS rows_restored
    FROM cells GROUP BY ALL
    HAVING list(cell ORDER BY cell) FILTER (published)
        IS DISTINCT FROM list(cell ORDER BY cell) FILTER (NOT published)
)
SELECT table_name, campaign_key,
    CASE WHEN rows_restored = 0 THEN 'removed' WHEN rows_published = 0 THEN 'reinstated'
        ELSE 'reverted' END AS action,
    rows_published, rows_restored,
    string_agg(name, ',' ORDER BY name) FILTER (rows_published * rows_restored > 0) AS changed_columns
FROM compared GROUP BY table_name, campaign_key, rows_published, rows_restored
