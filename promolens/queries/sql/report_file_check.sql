-- What each raw file's header lacks and adds.
WITH compared AS (
    SELECT *, list_has_any(header, required) AS has_header,
        list_sort(list_filter(required, lambda n: NOT list_contains(header, n))) AS missing,
        list_sort(list_filter(header, lambda n: n != '' AND NOT list_contains(required, n))) AS extra
    FROM report_records
)
SELECT file_path, run_date,
    CASE WHEN NOT has_header THEN 'no_header' WHEN len(missing) > 0 THEN 'missing_columns'
        ELSE 'ok' END AS status,
    CASE WHEN has_header THEN nullif(array_to_string(missing, ','), '') END AS missing_columns,
    CASE WHEN has_header THEN nullif(array_to_string(extra, ','), '') END AS extra_columns,
    CASE WHEN len(missing) = 0 THEN len(records) ELSE 0 END AS records
FROM compared
