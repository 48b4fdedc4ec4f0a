WITH {{data_files}},
found AS (
    SELECT folder, name, list_sort(list_distinct(list(data_type))) AS file_types,
           count(*) AS files_with
    FROM data_files JOIN footer_entries USING (file_id)
    WHERE name NOT IN ('Op', 'updated', 'id')
    GROUP BY folder, name
)
SELECT folder, name AS column_name, file_types,
       CASE WHEN len(file_types) = 1 THEN file_types[1]
            WHEN NOT list_has_all(['tinyint', 'smallint', 'int', 'bigint'], file_types) THEN 'string'
            WHEN 'bigint' IN file_types THEN 'bigint'
            WHEN 'int' IN file_types THEN 'int'
            WHEN 'smallint' IN file_types THEN 'smallint'
            ELSE 'string' END AS merged_type,
       files_with,
       (SELECT count(footer) FROM data_files WHERE folder = found.folder) - files_with
           AS files_without,
       (SELECT count(val) FROM data_cells WHERE folder = found.folder AND name = found.name)
           AS filled_rows
FROM found
