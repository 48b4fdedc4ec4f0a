WITH {{data_files}}
SELECT table_name, table_name || '_PIPE' AS loader_name, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes, min(modified_at) AS oldest_file_at,
       table_name IN (SELECT table_name FROM warehouse_columns) AS table_exists
FROM data_files
WHERE table_name || '_PIPE' NOT IN (SELECT upper(loader_name) FROM warehouse_loaders)
GROUP BY table_name
