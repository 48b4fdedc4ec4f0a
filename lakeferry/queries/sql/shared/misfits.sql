{{documents}},
-- A declared type becomes a JSON template, so that its paths can be listed like a document's.
declared_paths AS (
    SELECT entity, column_name, data_type,
           '$.' || column_name || lower(node.fullkey[2:]) AS path,
           CASE WHEN node.type = 'VARCHAR' THEN node.value ->> '$'
                WHEN json_exists(node.value, '$.element') THEN 'array' ELSE 'object' END AS wanted
    FROM entity_columns, json_tree(regexp_replace(
        replace(replace(replace(data_type, 'struct<', '{'), 'array<', '{element:'), '>', '}'),
        '(\w+)', '"\1"', 'g'
    )) AS node
),
misfit_columns AS (
    SELECT DISTINCT response_id, column_name, data_type
    FROM nodes
    JOIN declared_paths AS declared
      ON declared.entity = nodes.entity
     AND declared.path = regexp_replace(nodes.path, '\[\d+\]', '.element', 'g')
    WHERE kind <> 'null' AND NOT CASE wanted
        WHEN 'string' THEN true
        WHEN 'double' THEN kind = 'number'
        WHEN 'int' THEN json_kind LIKE '%BIGINT' AND try_cast(text AS INTEGER) IS NOT NULL
        ELSE kind = wanted END
),
classified AS (
    SELECT *,
           strftime(received_at, '%Y') AS year,
           strftime(received_at, '%m') AS month,
           strftime(received_at, '%d') AS day,
           CASE WHEN http_status IS NULL THEN 'connection'
                WHEN http_status <> 200 THEN 'http'
                WHEN NOT is_object THEN 'malformed'
                WHEN response_id IN (SELECT response_id FROM misfit_columns) THEN 'misfit'
           END AS error_type
    FROM responses
),
delivered AS (
    SELECT classified.*, texts
    FROM classified JOIN documents USING (response_id)
    WHERE error_type IS NULL AND classified.entity IN (SELECT entity FROM entity_columns)
)
