WITH {{data_files}},
loaded AS (FROM data_files WHERE footer IS NOT NULL),
columns AS (
    SELECT table_name, name, min([(modified_at >= '2024-03-01')::BIGINT, place]) AS arrival
    FROM footer_entries JOIN loaded USING (file_id)
    WHERE name NOT IN ('Op', 'updated', 'id')
    GROUP BY ALL
),
row_counts AS (
    SELECT table_name, count(*) AS row_count, count(*) FILTER (op = 'D') AS deletes
    FROM data_rows SEMI JOIN loaded USING (file_id) GROUP BY ALL
),
extremes AS (
    SELECT table_name, name, count(val) AS filled_rows, min(val) AS min_value, max(val) AS max_value
    FROM data_cells SEMI JOIN loaded USING (file_id) GROUP BY ALL
)
SELECT lower(table_name) AS manifest_name, name AS column_name,
       name || repeat('_', row_number() OVER (
           PARTITION BY table_name, lower(name) ORDER BY arrival, name
       ) - 1) AS sql_name,
       coalesce(row_count, 0) AS row_count, coalesce(deletes, 0) AS deletes,
       coalesce(filled_rows, 0) AS filled_rows, min_value, max_value
FROM columns LEFT JOIN row_counts USING (table_name) LEFT JOIN extremes USING (table_name, name)
