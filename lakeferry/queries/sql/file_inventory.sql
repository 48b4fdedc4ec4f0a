WITH {{data_files}}
SELECT file_id, folder, regexp_extract(file_path, '[^/]+$') AS file_name, size_bytes, modified_at,
       row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_path DESC) AS recency,
       modified_at < TIMESTAMP '2024-03-09' AS is_historic,
       CASE WHEN footer IS NULL THEN 'unreadable'
            WHEN file_id IN (SELECT file_id FROM footer_entries WHERE lower(name) = 'op')
                THEN 'changes'
            ELSE 'snapshot' END AS file_kind
FROM data_files
