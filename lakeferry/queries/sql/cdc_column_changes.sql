WITH {{change_log}},
cells AS (
    SELECT workorder_id, change_id, updated, place,
           unnest([
               'account_id', 'status', 'priority', 'amount', 'billable', 'due_date', 'site_code',
               'invoice_no'
           ]) AS column_name,
           unnest([
               account_id::VARCHAR, status, priority::VARCHAR, amount::VARCHAR, billable::VARCHAR,
               due_date::VARCHAR, site_code, invoice_no
           ]) AS text
    FROM log WHERE live
)
SELECT new.change_id, new.column_name, new.workorder_id, new.updated,
       old.text AS old_value, new.text AS new_value
FROM cells AS new
JOIN cells AS old
  ON old.workorder_id = new.workorder_id AND old.column_name = new.column_name
 AND old.place = new.place - 1
WHERE old.text IS DISTINCT FROM new.text
