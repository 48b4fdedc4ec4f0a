WITH {{change_log}},
signatures AS (
    SELECT updated, sum(from_lake) AS l, sum(1 - from_lake) AS w
    FROM (
        SELECT workorder_id, op, updated, status, amount, 0 AS from_lake FROM workorder_raw
        UNION ALL
        SELECT workorder_id::VARCHAR, op, strftime(updated, '%Y-%m-%d %H:%M:%S.%f'), status,
               amount::VARCHAR, 1
        FROM log
    )
    GROUP BY workorder_id, op, updated, status, amount
)
SELECT updated[:10] AS day, sum(l)::BIGINT AS in_lake, sum(w)::BIGINT AS in_warehouse,
       sum(least(l, w))::BIGINT AS matched, sum(greatest(l - w, 0))::BIGINT AS missing,
       sum(CASE WHEN l > 0 THEN greatest(w - l, 0) ELSE 0 END)::BIGINT AS doubled,
       sum(CASE WHEN l = 0 THEN w ELSE 0 END)::BIGINT AS unexplained
FROM signatures
GROUP BY 1
