-- The versions of each campaign's dates and title across the backlog.
WITH starts AS (
    SELECT campaign_key, date, campaign_end, email_title, run_date AS valid_from
    FROM reported_campaigns WHERE run_date IS NOT NULL
    QUALIFY [date::VARCHAR, campaign_end, email_title] IS DISTINCT FROM
        lag([date::VARCHAR, campaign_end, email_title]) OVER (PARTITION BY campaign_key ORDER BY run_date)
), periods AS (
    SELECT campaign_key, (row_number() OVER w)::INT AS version, date, campaign_end, email_title,
        valid_from, lead(valid_from) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY campaign_key ORDER BY valid_from)
)
SELECT *, (SELECT count(*) FROM reported_campaigns r
    WHERE r.campaign_key = p.campaign_key AND r.run_date >= p.valid_from
        AND (r.run_date < p.valid_to OR p.valid_to IS NULL)) AS sightings
FROM periods p
