WITH {{change_log}}
SELECT workorder_id, NOT live AS is_deleted, change_id, updated, account_id, status, amount, due_date
FROM deciding_rows
