"""Schema definitions for the platform's tables. Timestamps are timezone-naive and in UTC."""

# Source column types of the replicated work order table.
WORKORDER_TYPES = {
    "workorder_id": "bigint",
    "account_id": "bigint",
    "parent_id": "bigint",
    "status": "string",
    "priority": "smallint",
    "amount": "decimal(12,2)",
    "billable": "boolean",
    "due_date": "date",
    "created_at": "timestamp_ntz",
    "site_code": "string",
    "invoice_no": "string",
    "notes": "string",
}
WORKORDER_COLUMNS = tuple(WORKORDER_TYPES)
WORKORDER_KEY = "workorder_id"

_TYPED_COLUMNS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in WORKORDER_TYPES.items()
)
_STRING_COLUMNS_DDL = ", ".join(f"{name} string" for name in WORKORDER_TYPES)

SCHEMAS = {
    "workorder_snapshot": f"{_TYPED_COLUMNS_DDL}, updated timestamp_ntz, landed_at timestamp_ntz",
    "workorder_changes": f"""change_id bigint, op string, {_TYPED_COLUMNS_DDL}, channel string,
        updated timestamp_ntz, landed_at timestamp_ntz""",
    "workorder_raw": f"loaded_at string, op string, updated string, {_STRING_COLUMNS_DDL}",
    "lake_files": """file_id bigint, file_path string, size_bytes bigint,
        modified_at timestamp_ntz, footer array<struct<name:string,data_type:string>>,
        footer_rows bigint""",
    "lake_rows": """file_id bigint, row_no int, op string, updated timestamp_ntz, id bigint,
        cells array<struct<name:string,val:string>>""",
    "load_history": """load_id bigint, table_name string, file_id bigint,
        started_at timestamp_ntz, finished_at timestamp_ntz, outcome string, rows_loaded bigint,
        error_text string""",
    "source_ddl": """ddl_id bigint, issued_at timestamp_ntz, folder string, kind string,
        column_name string, new_name string, new_type string""",
    "warehouse_columns": "table_name string, column_name string, ordinal int, data_type string",
    "warehouse_loaders": "loader_name string, run_state string",
    "api_pages": """run_id bigint, page_offset int, entity string, run_date date,
        fullload string, requested_at timestamp_ntz, http_status int, body string""",
    "api_responses": """response_id bigint, run_id bigint, entity string, record_id string,
        url string, attempt int, requested_at timestamp_ntz, received_at timestamp_ntz,
        http_status int, body string""",
    "entity_columns": "entity string, column_name string, data_type string",
}
