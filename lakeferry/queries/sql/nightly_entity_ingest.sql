WITH {{misfits}}
SELECT entity, year, month, day,
       count(*) FILTER (error_type IS NULL) AS delivered,
       count(*) FILTER (error_type = 'misfit') AS misfits,
       count(*) FILTER (error_type = 'malformed') AS malformed,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls
FROM classified
WHERE entity IN (SELECT entity FROM entity_columns)
GROUP BY ALL
