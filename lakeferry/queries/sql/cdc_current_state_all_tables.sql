WITH {{data_files}}
SELECT folder, id, updated, file_id, cells, count(*) OVER (PARTITION BY folder, id) AS versions
FROM data_rows
QUALIFY op IS DISTINCT FROM 'D' AND row_number() OVER (
    PARTITION BY folder, id ORDER BY op IS NULL, updated DESC, file_id DESC, row_no DESC
) = 1
