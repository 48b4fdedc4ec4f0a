WITH {{change_log}}, {{kept_notes}}
SELECT change_id, op, workorder_id, account_id, parent_id, status, priority, amount, billable,
       due_date, created_at, site_code, invoice_no, coalesce(kept_notes, log.notes) AS notes,
       channel, updated
FROM log LEFT JOIN kept USING (notes)
