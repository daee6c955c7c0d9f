-- Each raw file's normalised header, and its records as lists of cells.
WITH files AS (
    SELECT file_path, run_date, string_split(content, chr(10)) AS lines FROM report_files
), records AS (
    SELECT file_path, run_date, list_prepend(coalesce(lines[6], ''), list_filter(
        regexp_extract_all(
            coalesce(array_to_string(lines[7:], chr(10)), '') || chr(10),
            '((?:"[^"]*")*[^,\n]*(?:,(?:"[^"]*")*[^,\n]*)*)\n', 1),
        lambda r: NOT regexp_full_match(r, ' *\r?'))) AS records
    FROM files
), cells AS (
    SELECT file_path, run_date, list_transform(records, lambda r: list_transform(
        regexp_extract_all(regexp_replace(r, '\r$', '') || ',', '((?:"[^"]*")*[^,]*),', 1),
        lambda c: CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END)) AS records
    FROM records
)
SELECT file_path, run_date, records[2:] AS records,
    list_transform(records[1], lambda h: replace(translate(lower(h), ' /', '__'), '(2)', '_2')) AS header,
    ['campaign_start', 'campaign_end', 'executed_date', 'campaign_id', 'campaign', 'program_id',
     'target_group_id', 'campaign_category', 'category', 'product', 'market_area', 'channel',
     'provider', 'marketing_event', 'marketing_type', 'email_title', 'campaign_name_2',
     'sms_message_part', 'push_execute', 'targeted_sent', 'delivery_success', 'opened_displayed',
     'clicked', 'unsubscription', 'delivery_failed'] AS required
FROM cells
