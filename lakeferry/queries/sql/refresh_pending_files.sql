WITH {{data_files}}
SELECT file_id, table_name, CASE WHEN footer IS NULL THEN 'failed' ELSE 'loaded' END AS outcome,
       (SELECT count(*) FROM lake_rows WHERE file_id = file.file_id AND footer IS NOT NULL)
           AS rows_loaded,
       (
           SELECT count(DISTINCT load_id) FROM load_history AS earlier
           WHERE earlier.file_id = file.file_id AND earlier.outcome = 'failed'
       ) AS earlier_failures
FROM data_files AS file
WHERE table_name IN (SELECT table_name FROM warehouse_columns)
  AND modified_at >= TIMESTAMP '2024-03-09'
  AND file_id NOT IN (SELECT file_id FROM load_history WHERE outcome = 'loaded')
