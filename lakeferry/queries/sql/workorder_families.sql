WITH RECURSIVE {{change_log}},
links AS MATERIALIZED (
    SELECT workorder_id AS child, parent_id AS parent
    FROM current_rows WHERE parent_id IN (SELECT workorder_id FROM current_rows)
),
-- The smallest id of a family reaches every member through larger ones.
reached AS (
    SELECT workorder_id AS origin, workorder_id FROM current_rows
    UNION
    SELECT origin, neighbour
    FROM reached
    JOIN (
        SELECT child AS workorder_id, parent AS neighbour FROM links
        UNION ALL SELECT parent, child FROM links
    ) USING (workorder_id)
    WHERE neighbour > origin
)
SELECT workorder_id, family_id, count(*) OVER members AS family_size,
       coalesce(sum(amount) OVER members, 0) AS family_amount
FROM current_rows
JOIN (SELECT workorder_id, min(origin) AS family_id FROM reached GROUP BY 1) USING (workorder_id)
WINDOW members AS (PARTITION BY family_id)
