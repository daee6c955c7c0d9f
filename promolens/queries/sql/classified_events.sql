-- The log with what each event means.
SELECT *,
    ia_type IN ('EMAIL_OUTBOUND', 'PUSH_DELIVERED') AS is_delivery,
    ia_type IN ('EMAIL_BOUNCE_SOFT', 'EMAIL_BOUNCE_HARD') AS is_bounce,
    ia_type IN ('EMAIL_OPENED', 'PUSH_DISPLAYED') AS is_open,
    ia_type IN ('CLICK_THROUGH', 'PUSH_CLICK') AS is_click,
    ia_type = 'PUSH_OUTBOUND' AS is_push_send,
    is_delivery OR is_bounce OR is_push_send AS is_send,
    is_send OR is_open OR is_click AS is_counted,
    date_trunc('month', ia_date)::DATE AS month
FROM interactions
