WITH {{data_files}},
newest AS (
    SELECT table_name, file_id, last_ordinal
    FROM data_files
    JOIN (SELECT table_name, max(ordinal) AS last_ordinal FROM warehouse_columns GROUP BY 1)
    USING (table_name)
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY modified_at DESC, file_path DESC) = 1
        AND footer IS NOT NULL
),
offered AS (
    SELECT table_name, name AS column_name, last_ordinal
    FROM newest JOIN footer_entries USING (file_id)
)
SELECT table_name, column_name, ordinal, data_type,
       CASE WHEN last_ordinal IS NULL THEN 'table_only' ELSE 'both' END AS origin
FROM warehouse_columns LEFT JOIN offered USING (table_name, column_name)
WHERE table_name IN (SELECT table_name FROM newest)
UNION ALL
SELECT table_name, column_name,
       (last_ordinal + row_number() OVER (PARTITION BY table_name ORDER BY column_name))::INTEGER,
       'STRING', 'added'
FROM offered ANTI JOIN warehouse_columns USING (table_name, column_name)
