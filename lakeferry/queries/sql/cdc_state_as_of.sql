WITH {{change_log}},
committed AS (FROM log WHERE op IS NULL OR updated <= TIMESTAMP '2024-03-07'),
actual AS (
    FROM committed QUALIFY place = max(place) OVER (PARTITION BY workorder_id) AND live
),
known AS (
    FROM committed WHERE op IS NULL OR landed_at <= TIMESTAMP '2024-03-07'
    QUALIFY place = max(place) OVER (PARTITION BY workorder_id) AND live
)
SELECT workorder_id, actual.status, actual.amount, actual.change_id, known.status AS known_status,
       known.amount AS known_amount, known.change_id AS known_change_id,
       CASE WHEN actual.live AND known.live THEN 'both' WHEN actual.live THEN 'true_only'
            ELSE 'known_only' END AS presence
FROM actual FULL JOIN known USING (workorder_id)
