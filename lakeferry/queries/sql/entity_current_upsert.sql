WITH {{documents}}
SELECT entity, record_id, response_id, modified_at, body, first_received_at
FROM current_documents
JOIN (SELECT entity, record_id, min(received_at) AS first_received_at FROM documents GROUP BY ALL)
USING (entity, record_id)
