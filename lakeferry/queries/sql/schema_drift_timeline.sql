WITH {{data_files}},
files AS (
    SELECT file_id, folder, modified_at,
           row_number() OVER (PARTITION BY folder ORDER BY modified_at, file_path) AS turn
    FROM data_files WHERE footer IS NOT NULL
),
held AS (
    SELECT folder, turn, name, data_type, true AS present,
           turn > min(turn) OVER (PARTITION BY folder, name) AS seen_before
    FROM files JOIN footer_entries USING (file_id) WHERE name <> 'Op'
)
SELECT file_id, name AS column_name, folder, modified_at,
       CASE WHEN old.present AND new.present THEN 'retyped' WHEN old.present THEN 'dropped'
            WHEN new.seen_before THEN 'readded' ELSE 'added' END AS drift,
       old.data_type AS old_type, new.data_type AS new_type
FROM held AS new
FULL JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM held) AS old USING (folder, turn, name)
JOIN files USING (folder, turn)
WHERE turn > 1
  AND (old.present IS NULL OR new.present IS NULL OR old.data_type IS DISTINCT FROM new.data_type)
