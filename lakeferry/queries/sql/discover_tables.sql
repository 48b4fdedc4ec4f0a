SELECT regexp_extract(file_path, '^lake/([^/]+)/', 1) AS folder, count(*) AS object_count,
       sum(size_bytes)::BIGINT AS total_bytes, upper(folder) AS table_name,
       upper(folder) || '_PIPE' AS loader_name, lower(folder) AS manifest_name,
       replace(folder, '-', '_') AS plain_name
FROM lake_files
WHERE folder <> ''
GROUP BY folder
