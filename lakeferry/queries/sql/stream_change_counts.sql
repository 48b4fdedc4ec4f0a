SELECT date_trunc('hour', updated) AS hour_start, count(*) FILTER (op = 'I') AS inserts,
       count(*) FILTER (op = 'U') AS updates, count(*) FILTER (op = 'D') AS deletes,
       count(*) FILTER (delay > 3600) AS late_rows, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(landed_at) - epoch_us(updated)) / 1e6 AS delay FROM workorder_changes)
GROUP BY 1
