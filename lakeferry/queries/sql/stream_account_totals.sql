WITH {{change_log}}
SELECT account_id, count(*) AS workorders, coalesce(sum(amount), 0) AS total_amount,
       coalesce(sum(amount) FILTER (billable), 0) AS billable_amount
FROM current_rows
GROUP BY account_id
