WITH {{misfits}},
tables AS (
    SELECT entity, count(*) AS row_count, count(DISTINCT received_at::DATE) AS partition_count
    FROM delivered GROUP BY entity
),
filled AS (
    SELECT entity, name AS column_name, count(*) AS filled_rows
    FROM nodes SEMI JOIN delivered USING (response_id)
    WHERE is_top AND kind <> 'null'
    GROUP BY ALL
)
SELECT entity, column_name, data_type, false AS is_partition,
       coalesce(filled_rows, 0) AS filled_rows, partition_count
FROM tables JOIN entity_columns USING (entity) LEFT JOIN filled USING (entity, column_name)
UNION ALL
SELECT entity, unnest(['year', 'month', 'day']), 'string', true, row_count, partition_count
FROM tables
