-- The figures of every stored campaign with a counted event, however old.
SELECT f.* EXCLUDE (bounced, undelivered, basis),
    if(channel = 'EMAIL', bounced, undelivered) AS delivery_failed,
    if(channel = 'EMAIL', NULL, basis) AS push_targeted_sent_event
FROM funnel_counts f JOIN campaign_detail USING (campaign_key)
