WITH {{runs}}, {{misfits}}, {{filled_columns}},
fetched AS (
    SELECT run_id, record_id, arg_min(response_id, [attempt, response_id]) AS response_id
    FROM api_responses WHERE http_status = 200 AND attempt BETWEEN 0 AND 5
    GROUP BY ALL
)
SELECT listed.run_id, listed.record_id, listed.entity, response_id,
       CASE WHEN response_id IS NULL THEN 'unfetched' ELSE coalesce(error_type, 'delivered') END
           AS outcome,
       arrival_day, filled_columns
FROM listed
LEFT JOIN fetched USING (run_id, record_id)
LEFT JOIN classified USING (response_id)
LEFT JOIN filled USING (response_id)
WHERE listed.entity IN (SELECT entity FROM entity_columns)
