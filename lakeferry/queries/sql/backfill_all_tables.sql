WITH {{data_files}},
earlier AS (
    SELECT table_name, sum(rows_loaded) AS loaded
    FROM (SELECT DISTINCT * FROM load_history WHERE outcome = 'loaded') GROUP BY 1
),
row_counts AS (
    SELECT table_name, count(*) AS row_count, count(*) FILTER (op = 'D') AS deletes
    FROM data_rows SEMI JOIN upkeep_files USING (file_id) GROUP BY 1
),
cell_counts AS (
    SELECT table_name, list_sort(list(DISTINCT name)) AS names, count(val) AS value_count
    FROM data_cells SEMI JOIN upkeep_files USING (file_id) GROUP BY 1
)
SELECT table_name, coalesce(loaded, 0)::BIGINT AS rows_before, coalesce(row_count, 0) AS rows_after,
       coalesce(deletes, 0) AS deletes_after, coalesce(names, []) AS data_columns,
       coalesce(value_count, 0) AS values_after
FROM (SELECT DISTINCT table_name FROM upkeep_files)
LEFT JOIN earlier USING (table_name)
LEFT JOIN row_counts USING (table_name)
LEFT JOIN cell_counts USING (table_name)
