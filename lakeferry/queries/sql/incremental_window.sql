WITH {{documents}}
SELECT fullload, response_id, entity, record_id, modified_at
FROM (SELECT *, unnest(['0', '1', 'true']) AS fullload FROM documents)
WHERE fullload = '1'
   OR modified_at >= TIMESTAMP '2024-02-29' AND modified_at < TIMESTAMP '2024-03-01'
