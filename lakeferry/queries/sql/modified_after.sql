WITH {{documents}}
SELECT entity, record_id, count(DISTINCT modified_at) AS versions,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM documents
WHERE modified_at > TIMESTAMP '2024-02-29'
GROUP BY entity, record_id
