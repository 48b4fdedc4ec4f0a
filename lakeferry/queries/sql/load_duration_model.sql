WITH samples AS (
    SELECT DISTINCT load_id, table_name, size_bytes / 1048576 AS x,
           (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS y
    FROM load_history JOIN lake_files USING (file_id)
    WHERE outcome = 'loaded'
),
lines AS (
    SELECT table_name, regr_intercept(y, x) AS base_seconds, regr_slope(y, x) AS seconds_per_mb
    FROM samples GROUP BY table_name HAVING count(*) >= 3 AND count(DISTINCT x) > 1
)
SELECT table_name, count(*) AS samples, base_seconds, seconds_per_mb,
       sqrt(avg((y - base_seconds - seconds_per_mb * x) ** 2)) AS rmse,
       CASE WHEN seconds_per_mb > 0 THEN (900 - base_seconds) / seconds_per_mb END AS budget_mb
FROM samples LEFT JOIN lines USING (table_name)
GROUP BY table_name, base_seconds, seconds_per_mb
