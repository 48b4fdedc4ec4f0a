WITH {{data_files}},
newest AS (
    SELECT table_name, footer IS NULL AS failed,
           list_transform(footer, lambda entry: entry.name) AS found,
           CASE WHEN 'op' IN list_transform(found, lambda name: lower(name)) THEN found
                ELSE ['Op'] || found END AS names
    FROM sync_files
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY modified_at DESC, file_path DESC) = 1
),
steps AS (
    SELECT table_name,
           CASE WHEN failed THEN 0
                ELSE len(list_filter(names, lambda name: name NOT IN coalesce(present, [])))
           END::INTEGER AS columns_added,
           CASE WHEN failed THEN 'failed' WHEN present IS NULL THEN 'created'
                WHEN columns_added > 0 THEN 'altered' ELSE 'unchanged' END AS action
    FROM newest
    LEFT JOIN (SELECT table_name, list(column_name) AS present FROM warehouse_columns GROUP BY 1)
    USING (table_name)
),
loaded AS (
    SELECT table_name, count(DISTINCT file_id) AS file_count, count(row_no) AS row_count
    FROM sync_files JOIN steps USING (table_name) LEFT JOIN lake_rows USING (file_id)
    WHERE footer IS NOT NULL AND action <> 'failed' AND (
        action = 'created'
        OR file_id NOT IN (SELECT file_id FROM load_history WHERE outcome = 'loaded')
    )
    GROUP BY table_name
)
SELECT table_name, action, columns_added,
       CASE WHEN action = 'failed' THEN 'none'
            WHEN table_name || '_PIPE' NOT IN (SELECT upper(loader_name) FROM warehouse_loaders)
                THEN 'created'
            WHEN action = 'altered' THEN 'replaced' ELSE 'none' END AS loader_action,
       coalesce(file_count, 0) AS files_loaded, coalesce(row_count, 0) AS rows_loaded
FROM steps LEFT JOIN loaded USING (table_name)
