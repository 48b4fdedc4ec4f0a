WITH {{documents}},
invoices AS (
    SELECT strings['$.entity.id'] AS customer_id, strings['$.currency.refname'] AS currency,
           numbers['$.amountremaining']::DECIMAL(38, 2) AS amount,
           DATE '2024-03-16'
               - try_cast(regexp_extract(strings['$.duedate'], '^\d{4}-\d\d-\d\d$') AS DATE) AS late
    FROM current_documents WHERE entity = 'invoice'
)
SELECT customer_id, currency, strings['$.companyname'] AS company_name, count(*) AS invoices,
       sum(amount) AS open_amount,
       coalesce(sum(amount) FILTER (late <= 0), 0) AS not_due,
       coalesce(sum(amount) FILTER (late > 0 AND late <= 30), 0) AS days_1_30,
       coalesce(sum(amount) FILTER (late > 30 AND late <= 60), 0) AS days_31_60,
       coalesce(sum(amount) FILTER (late > 60 AND late <= 90), 0) AS days_61_90,
       coalesce(sum(amount) FILTER (late > 90), 0) AS days_over_90,
       coalesce(sum(amount) FILTER (late IS NULL), 0) AS undated
FROM invoices LEFT JOIN current_documents ON entity = 'customer' AND record_id = customer_id
WHERE amount > 0
GROUP BY 1, 2, 3
