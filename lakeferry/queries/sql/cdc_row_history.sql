WITH {{change_log}}
SELECT workorder_id, account_id, parent_id, status, priority, amount, billable, due_date,
       created_at, site_code, invoice_no, notes, channel,
       CASE WHEN op IS NOT NULL THEN updated END AS valid_from,
       lead(updated) OVER (PARTITION BY workorder_id ORDER BY place) AS valid_to,
       valid_to IS NULL AS is_current
FROM log
QUALIFY live AND (op IS NULL OR valid_from IS DISTINCT FROM valid_to)
