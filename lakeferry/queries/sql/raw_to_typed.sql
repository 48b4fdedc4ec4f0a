WITH converted AS (
    SELECT raw, op,
           try_cast(regexp_extract(workorder_id, '^-?\d+$') AS BIGINT) AS workorder_id,
           try_cast(regexp_extract(priority, '^-?\d+$') AS SMALLINT) AS priority,
           try_cast(regexp_extract(amount, '^-?\d{1,10}(\.\d\d?)?$') AS DECIMAL(12, 2)) AS amount,
           CASE billable WHEN 'true' THEN true WHEN 'false' THEN false END AS billable,
           try_cast(regexp_extract(due_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS due_date,
           try_strptime(
               regexp_extract(updated, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}$'),
               '%Y-%m-%d %H:%M:%S.%f'
           ) AS updated
    FROM workorder_raw AS raw
)
SELECT * EXCLUDE (raw),
       list_sort(list_distinct([
           CASE WHEN workorder_id IS NULL AND raw.workorder_id IS NOT NULL THEN 'workorder_id' END,
           CASE WHEN priority IS NULL AND raw.priority IS NOT NULL THEN 'priority' END,
           CASE WHEN amount IS NULL AND raw.amount IS NOT NULL THEN 'amount' END,
           CASE WHEN billable IS NULL AND raw.billable IS NOT NULL THEN 'billable' END,
           CASE WHEN due_date IS NULL AND raw.due_date IS NOT NULL THEN 'due_date' END,
           CASE WHEN updated IS NULL AND raw.updated IS NOT NULL THEN 'updated' END
       ])) AS bad_columns
FROM converted
