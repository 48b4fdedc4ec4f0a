WITH {{data_files}}
SELECT folder, filesize_mb, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes < filesize_mb * 1048576) AS small_files,
       greatest(1, total_bytes // (filesize_mb * 1048576)) AS target_files,
       file_count - target_files AS files_saved
FROM (SELECT *, unnest([1, 64]) AS filesize_mb FROM upkeep_files)
GROUP BY folder, filesize_mb
