WITH {{documents}}
SELECT entity, name AS column_name,
       CASE WHEN bool_and(kind = 'boolean') FILTER (kind <> 'null') THEN 'boolean'
            WHEN bool_and(kind = 'number') FILTER (kind <> 'null') THEN 'double'
            ELSE 'string' END AS data_type
FROM nodes
WHERE is_top AND (entity, name) NOT IN (SELECT (entity, column_name) FROM entity_columns)
GROUP BY entity, name
