WITH {{data_files}},
newest AS (
    SELECT folder, file_id, list_transform(footer, lambda entry: entry.name) AS found,
           CASE WHEN 'op' IN list_transform(found, lambda name: lower(name)) THEN ['loaded_at']
                ELSE ['loaded_at', 'Op'] END || found AS names
    FROM data_files
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_path DESC) = 1
        AND footer IS NOT NULL
)
SELECT folder, place::INTEGER AS ordinal, names[place] AS column_name,
       CASE WHEN place = 1 THEN 'TIMESTAMP_NTZ' ELSE 'STRING' END AS data_type, file_id
FROM (SELECT *, generate_subscripts(names, 1) AS place FROM newest)
