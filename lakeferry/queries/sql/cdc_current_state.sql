WITH {{change_log}}
SELECT workorder_id, account_id, parent_id, status, priority, amount, billable, due_date,
       created_at, site_code, invoice_no, notes, channel, updated, op AS last_op
FROM current_rows
