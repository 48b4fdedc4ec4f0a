WITH {{data_files}},
offers AS (
    SELECT ddl_id, issued_at, folder, kind, upper(folder) AS table_name,
           CASE kind WHEN 'add_column' THEN column_name WHEN 'rename_column' THEN new_name END
               AS offered
    FROM source_ddl
),
applied AS (
    SELECT offers.*,
           CASE WHEN known.column_name IS NULL AND row_number() OVER (
               PARTITION BY offers.table_name, offered ORDER BY issued_at, ddl_id
           ) = 1 THEN offered END AS added_column
    FROM offers
    LEFT JOIN warehouse_columns AS known
      ON known.table_name = offers.table_name AND known.column_name = offered
)
SELECT ddl_id, table_name,
       CASE WHEN added_column IS NOT NULL THEN 'widened'
            WHEN kind IN ('truncate', 'drop_table') THEN 'logged' ELSE 'ignored' END AS action,
       added_column,
       (SELECT count(*) FROM data_rows WHERE folder = applied.folder AND updated <= issued_at)
           AS rows_kept
FROM applied
