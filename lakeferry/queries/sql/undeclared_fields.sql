WITH {{documents}}
SELECT entity, name AS field, count(*) AS documents, list_sort(list(DISTINCT kind)) AS kinds,
       min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM nodes
JOIN responses USING (response_id, entity)
ANTI JOIN (SELECT entity, column_name AS name FROM entity_columns) USING (entity, name)
WHERE is_top
GROUP BY entity, name
