-- The hub after the backlog: fixed columns from a campaign's first version, the rest from its last.
WITH versions AS (
    SELECT *, DATE '0001-01-01' AS run_date FROM campaign_hub
    UNION ALL BY NAME
    SELECT *, delivery_success AS delivered FROM reconciled_tags WHERE scope = 'backlog'
), spans AS (
    SELECT campaign_key, min(run_date) AS first_run, max(run_date) AS last_run, count(scope) AS runs_seen
    FROM versions GROUP BY campaign_key
)
SELECT s.campaign_key, a.campaign_start, z.campaign_end, z.executed_date, a.campaign_id, a.campaign,
    a.campaign_category, a.category, a.market_area, a.channel, a.provider, z.targeted_sent,
    z.delivered, z.opened_displayed, z.clicked, z.unsubscription, a.model, z.date, s.runs_seen
FROM spans s
JOIN versions a ON a.campaign_key = s.campaign_key AND a.run_date = s.first_run
JOIN versions z ON z.campaign_key = s.campaign_key AND z.run_date = s.last_run
