WITH periods AS (
    SELECT time_bucket(INTERVAL 3 HOUR, started_at) AS period_start,
           list_sort(list(DISTINCT table_name)) AS names,
           coalesce(list_sort(list(DISTINCT table_name) FILTER (outcome = 'failed')), [])
               AS failed_tables,
           count(*) AS load_count,
           coalesce(sum(rows_loaded) FILTER (outcome = 'loaded'), 0)::BIGINT AS rows_loaded
    FROM (SELECT DISTINCT * FROM load_history)
    GROUP BY 1
)
SELECT period_start, [name FOR name IN names IF name NOT IN failed_tables] AS succeeded_tables,
       failed_tables, load_count, rows_loaded,
       CASE WHEN len(failed_tables) > 0 THEN 500 ELSE 200 END AS status_code
FROM periods
