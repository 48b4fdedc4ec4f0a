SELECT DISTINCT * EXCLUDE (change_id, landed_at)
FROM workorder_changes
