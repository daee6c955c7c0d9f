-- Table sizes before, during and after a publishing run that stops in its third step.
WITH totals AS (
    SELECT (SELECT count(*) FROM campaign_detail) AS old_detail,
        (SELECT count(*) FROM publish_detail) AS new_detail,
        (SELECT count(*) FROM campaign_models) AS old_bridge,
        (SELECT count(*) FROM publish_bridge) AS new_bridge,
        (SELECT count(*) FROM campaign_hub) AS old_hub,
        (SELECT count(*) FROM publish_hub) AS new_hub,
        (SELECT count(*) FROM campaign_performance) AS old_figures,
        count(performance_clicked) AS new_figures, count(bridge_models) AS bridge_keys,
        coalesce(sum(detail_clicked), 0)::BIGINT AS detail_clicks,
        coalesce(sum(hub_clicked), 0)::BIGINT AS hub_clicks,
        coalesce(sum(performance_clicked), 0)::BIGINT AS logged_clicks
    FROM publish_batch
)
SELECT 'detail' AS table_name, old_detail AS rows_before, new_detail AS rows_at_stop,
    new_detail AS rows_after, new_detail AS keys_after, detail_clicks AS clicked_after FROM totals
UNION ALL SELECT 'bridge', old_bridge, new_bridge, new_bridge, bridge_keys, NULL FROM totals
UNION ALL SELECT 'hub', old_hub, old_hub, new_hub, new_hub, hub_clicks FROM totals
UNION ALL SELECT 'snapshot', 0, 0, new_hub, new_hub, hub_clicks FROM totals
UNION ALL SELECT 'performance', old_figures, old_figures, new_figures, new_figures, logged_clicks FROM totals
