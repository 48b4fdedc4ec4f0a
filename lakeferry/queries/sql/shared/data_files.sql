data_files AS (
    SELECT *,
           regexp_extract(file_path, '^lake/([^/]+)/', 1) AS folder,
           upper(folder) AS table_name
    FROM lake_files
    WHERE regexp_full_match(file_path, 'lake/[^/]+/[^/]+\.parquet')
),
upkeep_files AS (
    FROM data_files WHERE folder NOT IN ('ETL_CAR_TEST_V4', 'ETL_TEST_SHIP_V4', 'images')
),
sync_files AS (
    FROM data_files
    WHERE lower(folder) NOT IN (
        'remote_vendors', 'remote_purchase_codes', 'remote_users', 'remote_purchase_lines',
        'images', 'files', 'tracking_events', 'print_history', 'devices', 'fulltext',
        'projected_sales', 'calendar_events', 'export_history', 'db_backups', 'dashboard_tracking'
    )
),
data_rows AS (
    SELECT folder, table_name, lake_rows.* FROM lake_rows JOIN data_files USING (file_id)
),
data_cells AS (
    SELECT folder, table_name, file_id, unnest(cells, recursive := true) FROM data_rows
),
footer_entries AS (
    SELECT file_id, generate_subscripts(footer, 1) AS place, unnest(footer, recursive := true)
    FROM data_files
)
