WITH {{documents}},
links AS (
    SELECT entity, 'customer' AS target_entity, strings['$.entity.id'] AS target_id
    FROM current_documents WHERE entity IN ('invoice', 'creditmemo')
    UNION ALL SELECT entity, 'customer', strings['$.customer.id']
    FROM current_documents WHERE entity = 'customerpayment'
    UNION ALL SELECT entity, 'vendor', strings['$.entity.id']
    FROM current_documents
    WHERE entity IN ('vendorbill', 'purchaseorder', 'vendorsubsidiaryrelationship')
    UNION ALL SELECT entity, 'subsidiary', strings['$.subsidiary.id'] FROM current_documents
    UNION ALL SELECT entity, 'subsidiary', strings['$.parent.id']
    FROM current_documents WHERE entity = 'subsidiary'
    UNION ALL SELECT entity, 'employee', strings['$.supervisor.id']
    FROM current_documents WHERE entity = 'employee'
)
SELECT target_entity, target_id, count(*) AS reference_count,
       list_sort(list(DISTINCT entity)) AS from_entities
FROM links
ANTI JOIN documents ON documents.entity = target_entity AND record_id = target_id
WHERE target_id IS NOT NULL
GROUP BY target_entity, target_id
