-- The lines of the current report (null run_date) and of the backlog, each with its first fault.
WITH lines AS (
    SELECT * FROM campaign_report
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY run_date, file_path, record_no) AS src_order
    FROM report_csv_scan
)
SELECT *, CASE
    WHEN coalesce(regexp_replace(campaign_id, '\.0$', ''), '') = ''
        THEN ['missing_id', 'campaign_id', campaign_id]
    WHEN executed_date IS NOT NULL AND (
        NOT regexp_full_match(executed_date, '[0-9]{8}(\.0)?') OR executed_date LIKE '0000%'
        OR try_strptime(executed_date[:8], '%Y%m%d') IS NULL)
        THEN ['bad_date', 'executed_date', executed_date]
    ELSE list_filter([
        ['bad_counter', 'targeted_sent', targeted_sent],
        ['bad_counter', 'delivery_success', delivery_success],
        ['bad_counter', 'opened_displayed', opened_displayed],
        ['bad_counter', 'clicked', clicked],
        ['bad_counter', 'unsubscription', unsubscription],
        ['bad_counter', 'delivery_failed', delivery_failed]],
        lambda c: NOT regexp_full_match(trim(replace(c[3], ',', ''), ' '), '[+-]?[0-9]{1,18}'))[1]
    END AS fault
FROM lines
