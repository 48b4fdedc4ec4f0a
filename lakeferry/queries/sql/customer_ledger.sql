WITH {{documents}},
entries AS (
    SELECT entity, record_id,
           strings[CASE entity WHEN 'customerpayment' THEN '$.customer.id' ELSE '$.entity.id' END]
               AS customer_id,
           strings['$.currency.refname'] AS currency,
           try_cast(regexp_extract(strings['$.trandate'], '^\d{4}-\d\d-\d\d$') AS DATE) AS tran_date,
           CASE entity WHEN 'invoice' THEN 1 ELSE -1 END * numbers['$.total']::DECIMAL(38, 2)
               AS amount
    FROM current_documents
    WHERE entity IN ('invoice', 'creditmemo', 'customerpayment')
)
SELECT *,
       sum(amount) OVER (PARTITION BY customer_id, currency ORDER BY tran_date, entity, record_id)
           AS balance
FROM entries
WHERE customer_id IS NOT NULL AND tran_date IS NOT NULL AND amount IS NOT NULL
