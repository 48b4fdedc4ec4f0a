WITH {{runs}},
counts AS (
    SELECT run_id, count(*) AS ids, count(succeeded) AS good
    FROM listed
    LEFT JOIN (
        SELECT DISTINCT run_id, record_id, true AS succeeded
        FROM api_responses WHERE http_status = 200 AND attempt BETWEEN 0 AND 5
    ) USING (run_id, record_id)
    GROUP BY run_id
)
SELECT run_id, entity, run_date,
       'lastModifiedDate ON_OR_AFTER "' || strftime(run_date - 1, '%d/%m/%Y')
           || '" AND lastModifiedDate BEFORE "' || strftime(run_date, '%d/%m/%Y') || '"'
           AS query_filter,
       coalesce(ids, 0) AS listed, coalesce(good, 0) AS fetched,
       coalesce(ids - good, 0) AS unfetched,
       CASE WHEN NOT complete THEN 'aborted' WHEN ids IS NULL THEN 'empty'
            WHEN ids > good THEN 'partial' ELSE 'complete' END AS outcome
FROM runs LEFT JOIN counts USING (run_id)
WHERE NOT is_full
