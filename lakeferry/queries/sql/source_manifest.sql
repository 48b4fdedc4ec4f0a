WITH {{data_files}}
SELECT table_name, place::INTEGER AS ordinal, name AS column_name,
       CASE WHEN entry.data_type IN ('boolean', 'bigint', 'float', 'date', 'timestamp', 'json')
                THEN entry.data_type
            WHEN entry.data_type = 'int' THEN 'integer'
            WHEN entry.data_type IN ('tinyint', 'smallint') THEN 'smallint'
            WHEN entry.data_type = 'double' THEN 'double precision'
            WHEN entry.data_type = 'string' THEN 'varchar'
            WHEN entry.data_type = 'binary' THEN 'bytea'
            WHEN entry.data_type LIKE 'decimal%' THEN 'numeric'
            ELSE 'unsupported' END AS data_type,
       true AS nullable
FROM (
    SELECT lower(folder) AS table_name, arg_min(file_id, file_path) AS file_id
    FROM data_files WHERE footer IS NOT NULL GROUP BY 1
)
JOIN footer_entries AS entry USING (file_id)
