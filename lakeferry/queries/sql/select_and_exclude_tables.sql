WITH {{data_files}}
SELECT folder, pattern, folder LIKE pattern AS selected,
       folder LIKE pattern AND folder IN (SELECT folder FROM sync_files) AS in_sync,
       folder LIKE pattern AND folder IN (SELECT folder FROM upkeep_files) AS in_upkeep
FROM (SELECT DISTINCT folder, unnest(['%', 'quote%', '%Bands']) AS pattern FROM data_files)
