WITH {{data_files}}
SELECT folder, count(footer) AS files_before,
       coalesce(sum(size_bytes) FILTER (footer IS NOT NULL), 0)::BIGINT AS bytes_before,
       count(*) FILTER (footer IS NULL) AS unreadable_files,
       greatest(1, bytes_before // (64 * 1048576)) AS target_files,
       coalesce(sum(row_count) FILTER (footer IS NOT NULL), 0)::BIGINT AS rows_after,
       coalesce(sum(value_count) FILTER (footer IS NOT NULL), 0)::BIGINT AS values_after
FROM upkeep_files
LEFT JOIN (SELECT file_id, count(*) AS row_count FROM data_rows GROUP BY 1) USING (file_id)
LEFT JOIN (SELECT file_id, count(val) AS value_count FROM data_cells GROUP BY 1) USING (file_id)
GROUP BY folder
