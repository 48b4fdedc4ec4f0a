SELECT table_name, last_loaded_at,
       (epoch_us(TIMESTAMP '2024-03-16') - epoch_us(last_loaded_at)) // 1000000 AS age_seconds,
       CASE WHEN last_loaded_at IS NULL OR last_loaded_at < TIMESTAMP '2024-03-15' THEN 'error'
            WHEN last_loaded_at < TIMESTAMP '2024-03-15 12:00:00' THEN 'warn'
            ELSE 'pass' END AS freshness
FROM (SELECT DISTINCT table_name FROM warehouse_columns)
LEFT JOIN (
    SELECT table_name, max(finished_at) AS last_loaded_at
    FROM load_history
    WHERE outcome = 'loaded' AND finished_at <= TIMESTAMP '2024-03-16'
    GROUP BY table_name
) USING (table_name)
