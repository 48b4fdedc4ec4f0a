WITH {{documents}},
purchases AS (
    SELECT entity = 'vendorbill' AS is_bill, strings['$.entity.id'] AS vendor_id,
           try_cast(regexp_extract(strings['$.trandate'], '^\d{4}-\d\d-\d\d$') AS DATE) AS tran_date,
           coalesce(numbers['$.total']::DOUBLE, 0) * coalesce(numbers['$.exchangerate']::DOUBLE, 1)
               AS worth
    FROM current_documents
    WHERE entity IN ('purchaseorder', 'vendorbill')
)
SELECT vendor_id, strftime(tran_date, '%Y-%m') AS month, strings['$.companyname'] AS vendor_name,
       count(*) FILTER (NOT is_bill) AS order_count,
       coalesce(sum(worth) FILTER (NOT is_bill), 0) AS ordered,
       count(*) FILTER (is_bill) AS bill_count, coalesce(sum(worth) FILTER (is_bill), 0) AS billed
FROM purchases LEFT JOIN current_documents ON entity = 'vendor' AND record_id = vendor_id
WHERE tran_date IS NOT NULL
GROUP BY 1, 2, 3
