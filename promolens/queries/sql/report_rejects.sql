-- The lines of the current report that cannot be typed.
SELECT src_order, fault[1] AS reason, fault[2] AS bad_column, fault[3] AS bad_value
FROM judged_lines WHERE run_date IS NULL AND fault IS NOT NULL
