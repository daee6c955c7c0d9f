-- The hub cells that publishing changes.
WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM dated_snapshot)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date, campaign_key))))
)
SELECT campaign_key, column_name, 'changed' AS change, a.cell AS old_value, b.cell AS new_value
FROM cells a JOIN cells b USING (campaign_key, column_name)
WHERE a.snapshot_date < b.snapshot_date AND a.cell IS DISTINCT FROM b.cell
UNION ALL
SELECT campaign_key, NULL,
    CASE WHEN min(snapshot_date) = DATE '2024-12-31' THEN 'added' ELSE 'removed' END, NULL, NULL
FROM dated_snapshot GROUP BY campaign_key HAVING count(*) = 1
