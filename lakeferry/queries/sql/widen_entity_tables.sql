WITH {{misfits}}, {{filled_columns}},
added AS (
    SELECT response_id, list(name ORDER BY name) AS names, list(text ORDER BY name) AS texts
    FROM members WHERE NOT is_declared GROUP BY ALL
)
SELECT response_id, entity, arrival_day, filled_columns,
       coalesce(names, []) AS added_columns, coalesce(added.texts, []) AS added_values
FROM delivered JOIN filled USING (response_id) LEFT JOIN added USING (response_id)
