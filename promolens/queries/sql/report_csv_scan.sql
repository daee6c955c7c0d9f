-- The records of the files that have every report column, as text cells.
WITH records AS (
    SELECT file_path, run_date, header, required,
        unnest(records) AS cells, generate_subscripts(records, 1) AS record_no
    FROM report_records WHERE list_has_all(header, required)
), ordered AS (
    SELECT file_path, record_no, run_date, list_transform(
        list_transform(required, lambda name: cells[list_position(header, name)]),
        lambda cell: CASE WHEN cell NOT IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A',
            '#NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND',
            '1.#QNAN', '-1.#QNAN') THEN cell END) AS c
    FROM records
)
SELECT file_path, record_no, run_date, c[1] AS campaign_start, c[2] AS campaign_end,
    c[3] AS executed_date, c[4] AS campaign_id, c[5] AS campaign, c[6] AS program_id,
    c[7] AS target_group_id, c[8] AS campaign_category, c[9] AS category, c[10] AS product,
    c[11] AS market_area, c[12] AS channel, c[13] AS provider, c[14] AS marketing_event,
    c[15] AS marketing_type, c[16] AS email_title, c[17] AS campaign_name_2,
    c[18] AS sms_message_part, c[19] AS push_execute, c[20] AS targeted_sent,
    c[21] AS delivery_success, c[22] AS opened_displayed, c[23] AS clicked,
    c[24] AS unsubscription, c[25] AS delivery_failed
FROM ordered
