SELECT table_name, column_name, ordinal,
       CASE WHEN load_time_type IS NULL THEN 'no_column'
            WHEN load_time_type IN ('TIMESTAMP_NTZ', 'TIMESTAMP_NTZ(9)') THEN 'already_right'
            ELSE 'rebuilt' END AS action,
       data_type AS old_type,
       CASE WHEN action = 'rebuilt' AND column_name = 'loaded_at' THEN 'TIMESTAMP_NTZ'
            ELSE data_type END AS new_type
FROM warehouse_columns
LEFT JOIN (
    SELECT table_name, upper(data_type) AS load_time_type
    FROM warehouse_columns WHERE column_name = 'loaded_at'
) USING (table_name)
