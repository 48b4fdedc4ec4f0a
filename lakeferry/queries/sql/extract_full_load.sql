WITH {{runs}}
SELECT listed.run_id, listed.record_id, listed.entity,
       'https://erp.example/record/v1/' || listed.entity || '/' || listed.record_id AS url,
       CASE WHEN http_status = 200 THEN 'fetched' WHEN response_id IS NULL THEN 'missing'
            ELSE 'failed' END AS outcome,
       response_id, attempt, http_status, body
FROM listed
LEFT JOIN api_responses AS answer
  ON answer.run_id = listed.run_id AND answer.record_id = listed.record_id
 AND attempt BETWEEN 0 AND 5
WHERE is_full
QUALIFY row_number() OVER (
    PARTITION BY listed.run_id, listed.record_id
    ORDER BY CASE WHEN http_status = 200 THEN [attempt, response_id] END NULLS LAST,
             attempt DESC, response_id DESC
) = 1
