responses AS (
    SELECT DISTINCT *,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
               AS is_object
    FROM api_responses
),
-- Every value of every document, under its lower-cased path such as $.entity.links[0].href.
nodes AS (
    SELECT response_id, entity, lower(replace(node.fullkey, '"', '')) AS path,
           node.path = '$' AND node.key IS NOT NULL AS is_top, lower(node.key) AS name,
           node.type AS json_kind, node.value ->> '$' AS text,
           CASE WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_kind = 'VARCHAR' THEN 'string' ELSE lower(json_kind) END AS kind
    FROM responses, json_tree(CASE WHEN http_status = 200 AND is_object THEN body END) AS node
),
documents AS (
    SELECT *
    FROM responses
    JOIN (
        SELECT response_id,
               map_from_entries(list((path, text)) FILTER (kind <> 'null')) AS texts,
               map_from_entries(list((path, text)) FILTER (kind = 'string')) AS strings,
               map_from_entries(list((path, text)) FILTER (kind = 'number')) AS numbers,
               max(try_strptime(text, '%Y-%m-%dT%H:%M:%SZ')) FILTER (
                   path = '$.lastmodifieddate'
                   AND regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
               ) AS modified_at
        FROM nodes
        GROUP BY response_id
    ) USING (response_id)
),
current_documents AS (
    FROM documents
    QUALIFY row_number() OVER (
        PARTITION BY entity, record_id ORDER BY requested_at DESC, response_id DESC
    ) = 1
)
