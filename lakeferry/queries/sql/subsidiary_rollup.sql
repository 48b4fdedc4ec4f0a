WITH RECURSIVE {{documents}},
subsidiaries AS MATERIALIZED (
    SELECT record_id AS id, strings['$.parent.id'] AS parent
    FROM current_documents WHERE entity = 'subsidiary'
),
families AS (
    SELECT id AS subsidiary_id, id AS member FROM subsidiaries
    UNION
    SELECT subsidiary_id, id FROM families JOIN subsidiaries ON parent = member
),
invoices AS (
    SELECT strings['$.subsidiary.id'] AS member,
           coalesce(numbers['$.total']::DOUBLE, 0) * coalesce(numbers['$.exchangerate']::DOUBLE, 1)
               AS worth
    FROM current_documents WHERE entity = 'invoice'
)
SELECT subsidiary_id, count(DISTINCT member) AS family_size,
       coalesce(sum(worth) FILTER (member = subsidiary_id), 0) AS own_amount,
       count(worth) AS family_invoices, coalesce(sum(worth), 0) AS family_amount
FROM families LEFT JOIN invoices USING (member)
GROUP BY subsidiary_id
