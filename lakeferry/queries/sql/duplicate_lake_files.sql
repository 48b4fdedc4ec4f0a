WITH {{data_files}}
SELECT file_id, folder,
       first_value(file_id) OVER (PARTITION BY folder, content ORDER BY modified_at, file_path)
           AS original_file_id,
       len(content) AS row_count
FROM data_files
JOIN (SELECT file_id, list_sort(list((op, updated, id, cells))) AS content FROM lake_rows GROUP BY 1)
USING (file_id)
QUALIFY file_id <> original_file_id
