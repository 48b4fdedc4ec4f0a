WITH {{data_files}}
SELECT file.file_id, folder, load_id,
       (epoch_us(finished_at) - epoch_us(modified_at)) // 1000 AS wait_ms, load_id IS NULL AS overdue
FROM data_files AS file
LEFT JOIN load_history AS history
  ON history.file_id = file.file_id AND outcome = 'loaded'
 AND finished_at BETWEEN modified_at AND modified_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY file.file_id ORDER BY finished_at, load_id) = 1
