WITH {{data_files}}
SELECT file_id, row_no, table_name, op, id::VARCHAR AS id,
       [named[name] FOR name IN names IF name NOT IN ('loaded_at', 'Op', 'updated', 'id')]
           AS row_values,
       len([cell FOR cell IN cells IF cell.val IS NOT NULL AND cell.name NOT IN names])::INTEGER
           AS dropped_values
FROM (SELECT *, map_from_entries(cells) AS named FROM data_rows)
JOIN (
    SELECT table_name, list(column_name ORDER BY ordinal) AS names FROM warehouse_columns GROUP BY 1
) USING (table_name)
