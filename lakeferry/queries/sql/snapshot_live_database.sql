WITH {{change_log}},
cutover AS (SELECT max(updated) AS instant FROM workorder_snapshot),
landed AS (
    SELECT 'changes' AS phase, * FROM log WHERE updated > (FROM cutover)
    UNION ALL
    SELECT 'snapshot',
           * REPLACE (NULL AS change_id, NULL AS op, NULL AS channel, (FROM cutover) AS updated)
    FROM (
        FROM log WHERE updated <= (FROM cutover)
        QUALIFY place = max(place) OVER (PARTITION BY workorder_id) AND live
    )
)
SELECT phase, change_id, op, workorder_id, account_id, parent_id, status, priority, amount, billable,
       due_date, created_at, site_code, invoice_no, notes, channel, updated
FROM landed
