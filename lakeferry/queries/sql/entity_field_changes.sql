WITH {{documents}},
-- A field's content is the set of its paths with their values.
fields AS (
    SELECT response_id, regexp_extract(path, '^\$\.([^.\[]+)', 1) AS field,
           list((path, kind, CASE kind
               WHEN 'number' THEN (text::DOUBLE + 0)::VARCHAR
               WHEN 'array' THEN json_array_length(text)::VARCHAR
               WHEN 'object' THEN '' ELSE text END) ORDER BY path) AS content
    FROM nodes
    WHERE kind <> 'null' AND path <> '$'
    GROUP BY 1, 2
),
pairs AS (
    SELECT response_id, entity, record_id, lag(response_id) OVER fetches AS previous_response_id,
           coalesce(texts['$.lastmodifieddate'] = lag(texts['$.lastmodifieddate']) OVER fetches, false)
               AS silent
    FROM documents
    WINDOW fetches AS (PARTITION BY entity, record_id ORDER BY requested_at, response_id)
    QUALIFY previous_response_id IS NOT NULL
),
earlier AS (
    SELECT pairs.response_id, field, content
    FROM pairs JOIN fields ON fields.response_id = previous_response_id
)
SELECT response_id, field, entity, record_id, previous_response_id,
       CASE WHEN earlier.content IS NULL THEN 'added' WHEN fields.content IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       silent
FROM fields FULL JOIN earlier USING (response_id, field) JOIN pairs USING (response_id)
WHERE fields.content IS DISTINCT FROM earlier.content AND field <> 'lastmodifieddate'
