SELECT workorder_id, account_id, status, amount, updated, loaded_at
FROM workorder_raw
WHERE op = 'D'
