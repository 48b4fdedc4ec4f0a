WITH {{change_log}}, {{documents}},
work AS (
    SELECT upper(trim(invoice_no, ' ')) AS invoice_no, count(*) AS workorders,
           coalesce(sum(amount), 0) AS work_amount
    FROM current_rows GROUP BY 1
),
billed AS (
    SELECT upper(trim(strings['$.tranid'], ' ')) AS invoice_no, count(*) AS found,
           sum(numbers['$.subtotal']::DECIMAL(38, 2)) AS subtotal
    FROM current_documents WHERE entity = 'invoice' GROUP BY 1
)
SELECT invoice_no, workorders, work_amount, coalesce(found, 0) AS invoices,
       coalesce(subtotal, 0) AS invoiced_amount,
       CASE WHEN invoices = 0 THEN 'no_invoice' WHEN invoices > 1 THEN 'several_invoices'
            WHEN invoiced_amount = work_amount THEN 'equal' ELSE 'differs' END AS finding
FROM work LEFT JOIN billed USING (invoice_no)
WHERE invoice_no <> ''
