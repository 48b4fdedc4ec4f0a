WITH {{change_log}}
SELECT change.change_id, change.workorder_id, change.updated,
       CASE change.op WHEN 'I' THEN 'duplicate_insert' WHEN 'U' THEN 'missing_on_update'
            ELSE 'missing_on_delete' END AS conflict,
       CASE change.op WHEN 'D' THEN 'IGNORE_RECORD' ELSE 'LOG_ERROR' END AS policy,
       earlier.change_id AS previous_change_id
FROM log AS change
LEFT JOIN log AS earlier
  ON earlier.workorder_id = change.workorder_id AND earlier.place = change.place - 1
WHERE CASE WHEN earlier.live THEN change.op = 'I' ELSE change.op IN ('U', 'D') END
