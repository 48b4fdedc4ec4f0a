log AS (
    SELECT *,
           op IS DISTINCT FROM 'D' AS live,
           row_number() OVER (
               PARTITION BY workorder_id ORDER BY op IS NOT NULL, updated, change_id
           ) AS place
    FROM (FROM workorder_changes UNION ALL BY NAME FROM workorder_snapshot)
),
deciding_rows AS (
    FROM log QUALIFY place = max(place) OVER (PARTITION BY workorder_id)
),
current_rows AS (
    FROM deciding_rows WHERE live
)
