WITH {{documents}}
SELECT entity, record_id, url,
       CASE WHEN http_status IS NULL THEN 'connection' WHEN http_status <> 200 THEN 'http'
            WHEN NOT is_object THEN 'malformed' END AS problem,
       http_status, requested_at AS last_tried_at,
       max(requested_at) FILTER (http_status = 200 AND is_object) OVER record AS last_good_at
FROM responses
WINDOW record AS (PARTITION BY entity, record_id)
QUALIFY row_number() OVER (record ORDER BY requested_at DESC, response_id DESC) = 1
    AND problem IS NOT NULL
