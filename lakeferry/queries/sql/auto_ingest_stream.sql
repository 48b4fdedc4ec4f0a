WITH {{data_files}}
SELECT file_id, table_name, count(*) AS row_count,
       count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'U') AS updates,
       count(*) FILTER (op = 'D') AS deletes, count(*) FILTER (op IS NULL) AS no_op,
       max(updated) AS last_updated
FROM data_rows
GROUP BY file_id, table_name
