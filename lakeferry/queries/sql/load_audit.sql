WITH {{data_files}}
SELECT file_id, folder, count(*) FILTER (outcome = 'loaded') AS good_loads,
       count(*) FILTER (outcome = 'failed') AS failed_loads,
       coalesce(sum(counted), 0)::BIGINT AS rows_loaded,
       CASE WHEN folder IS NULL THEN 'unknown_file'
            WHEN count(load_id) = 0 THEN 'never_tried'
            WHEN good_loads = 0 THEN 'failed'
            WHEN good_loads > 1 THEN 'doubled'
            WHEN footer_rows IS NULL OR sum(counted) IS NULL THEN 'unverified'
            WHEN footer_rows <> sum(counted) THEN 'miscounted' ELSE 'ok' END AS finding
FROM data_files
FULL JOIN (
    SELECT DISTINCT load_id, file_id, outcome,
           CASE outcome WHEN 'loaded' THEN rows_loaded END AS counted
    FROM load_history
) USING (file_id)
GROUP BY file_id, folder, footer_rows
