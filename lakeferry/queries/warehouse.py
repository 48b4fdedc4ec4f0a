"""Queries that load the warehouse from the lake and audit the loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.clock import timestamp_ntz_lit
from lakeferry.functions.columns import column
from lakeferry.jobs import loading, sync
from lakeferry.jobs.manifest import publish_tables
from lakeferry.operators.cells import SHARED_COLUMNS, to_cells
from lakeferry.operators.frames import read_and_union_tables
from lakeferry.operators.raw import FILE_ID, LOADED_AT, OP, ROW_NO, find_op_column
from lakeferry.plans import loads as plans
from lakeferry.plans.lake import is_readable
from lakeferry.plans.schema import rows_at_statements
from lakeferry.queries.inputs import NOW, SYNC_DENY_LIST, WORKORDERS, QueryInputs
from lakeferry.reports import loads as reports
from lakeferry.reports.lake import column_stats
from lakeferry.streaming.drift import ingest_in_file_order
from lakeferry.streaming.ingest import ingest_rows

VISIT_COLUMNS = (
    "site_id",
    "arrived_at",
    "minutes",
    "outcome",
    "mileage",
    "signed_off",
    "weather",
    "verdict",
    "crew_size",
)
SECOND_LOAD_FROM = datetime(2024, 3, 1)

_PROFILE_SCHEMA = """manifest_name string, column_name string, sql_name string, row_count bigint,
    deletes bigint, filled_rows bigint, min_value string, max_value string"""
_ALIGNED_SCHEMA = """table_name string, file_id bigint, row_no int, own map<string,string>,
    row_values array<string>"""


def sync_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled sync and report table creation, schema evolution and loads per table."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse(
        "warehouse_columns", "warehouse_loaders", "load_history"
    )
    return sync.sync_tables(inputs.lake(), warehouse, NOW, SYNC_DENY_LIST).tables


def publish_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an empty warehouse, load it in two batches and profile each column via Spark SQL."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.lake()
    warehouse = inputs.warehouse()
    published_names = warehouse.publish(inputs.database)
    files = inputs.data_files().where(is_readable())
    in_first_batch = F.col("modified_at") < timestamp_ntz_lit(SECOND_LOAD_FROM)
    for batch in (files.where(in_first_batch), files.where(~in_first_batch)):
        last_load = loading.finish_last_load(lake, warehouse, NOW)
        loading.load_files(
            lake, warehouse, batch, NOW, after=last_load
        ).tables.or_raise()

    def profile_table(name: str) -> DataFrame:
        sql_names = warehouse.table(name).stored_names()
        data_columns = {
            c: sql_names[c] for c in sql_names if c not in (LOADED_AT, *SHARED_COLUMNS)
        }
        return column_stats(
            spark.sql(f"SELECT * FROM {published_names.of(name)}"), data_columns
        )

    profiles = read_and_union_tables(
        spark, profile_table, warehouse.table_names(), _PROFILE_SCHEMA
    )
    publish_tables(warehouse, inputs.database, f"{inputs.scratch}/sources.yml")
    return profiles.withColumn("manifest_name", F.lower("manifest_name"))


def auto_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lake rows into their raw tables and count ingested rows by file and operation."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse()
    checkpoint = f"{inputs.scratch}/checkpoint"
    ingest_rows(inputs.stream("lake_rows"), inputs.data_files, warehouse, checkpoint)
    ingested_rows = read_and_union_tables(
        spark,
        lambda name: warehouse.table(name).read_with_lineage(),
        warehouse.table_names(),
        f"table_name string, {FILE_ID} bigint, {OP} string, updated string",
    )
    op = F.col(OP)
    return ingested_rows.groupBy(F.col(FILE_ID).alias("file_id"), "table_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(op == "I").alias("inserts"),
        F.count_if(op == "U").alias("updates"),
        F.count_if(op == "D").alias("deletes"),
        F.count_if(op.isNull()).alias("no_op"),
        F.max(F.col("updated").cast("timestamp_ntz")).alias("last_updated"),
    )


def restart_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the `visits` folder, which has schema drift, into a raw table and read it back."""
    inputs = QueryInputs(spark, data_dir)
    table = inputs.warehouse().table("VISITS")
    table.widen(SHARED_COLUMNS)
    ingest_in_file_order(
        inputs.stream("lake_rows"),
        lambda: inputs.data_files().where("folder = 'visits'"),
        table,
        f"{inputs.scratch}/checkpoint",
    )
    columns = {
        name: column(sql_name) for name, sql_name in table.stored_names().items()
    }
    null_string = F.lit(None).cast("string")
    return table.read_with_lineage().select(
        F.col(FILE_ID).alias("file_id"),
        F.col(ROW_NO).alias("row_no"),
        F.col(OP).alias("op"),
        F.col("updated").cast("timestamp_ntz"),
        F.col("id").cast("bigint"),
        *(columns.get(name, null_string).alias(name) for name in VISIT_COLUMNS),
    )


def apply_source_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the source DDL and report each statement's action and retained row count."""
    inputs = QueryInputs(spark, data_dir)
    statements = inputs.read("source_ddl")
    actions = sync.apply_source_ddl(statements, inputs.warehouse("warehouse_columns"))
    retained_counts = rows_at_statements(inputs.lake().rows(), statements)
    return actions.join(retained_counts, ["folder", "issued_at"]).select(
        "ddl_id", "table_name", "action", "added_column", "rows_kept"
    )


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve each table's schema from its latest file and list the columns with their origins."""
    inputs = QueryInputs(spark, data_dir)
    return sync.evolve_tables(inputs.lake(), inputs.warehouse("warehouse_columns"))


def unregistered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lake tables that have no registered loader, with their pending files."""
    inputs = QueryInputs(spark, data_dir)
    return plans.unregistered_tables(
        inputs.data_files(),
        inputs.read("warehouse_loaders"),
        inputs.read("warehouse_columns"),
    )


def refresh_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the past week's files that were never loaded and return the outcome for each."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse("warehouse_columns", "load_history")
    failure_counts = (
        warehouse.read_history()
        .where(plans.has_failed())
        .groupBy("file_id")
        .agg(F.count_distinct("load_id").alias("earlier_failures"))
    )
    loads = loading.refresh(inputs.lake(), warehouse, NOW).files
    outcomes = loads.select("file_id", "table_name", "outcome", "rows_loaded")
    return outcomes.join(failure_counts, "file_id", "left").fillna(0)


def copy_into_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into the existing tables by column name and return the schema-aligned rows."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse("warehouse_columns")
    loading.copy_into(inputs.lake(), warehouse, NOW).or_raise()

    def read_loaded_rows(name: str) -> DataFrame:
        table = warehouse.table(name)
        columns = {c: column(sql_name) for c, sql_name in table.stored_names().items()}
        data_columns = [
            columns[c] for c in columns if c not in (LOADED_AT, *SHARED_COLUMNS)
        ]
        shared_names = {"op": find_op_column(columns), "id": "id"}
        shared_columns = {
            key: columns[c] for key, c in shared_names.items() if c in columns
        }
        return table.read_with_lineage().select(
            F.col(FILE_ID).alias("file_id"),
            F.col(ROW_NO).alias("row_no"),
            F.map_from_entries(to_cells(shared_columns)).alias("own"),
            F.array(*data_columns).cast("array<string>").alias("row_values"),
        )

    def resolve(name: str) -> Column:
        """Return the loaded value, using the source value only if the table lacks the column."""
        loaded_value = F.when(F.map_contains_key("own", name), F.col("own")[name])
        return loaded_value.otherwise(F.col(name).cast("string")).alias(name)

    rows = inputs.lake().rows().withColumn("table_name", F.upper("folder"))
    source_rows = plans.with_dropped_value_count(rows, warehouse.catalog())
    join_keys = ["file_id", "row_no", "table_name"]
    joined = read_and_union_tables(
        spark, read_loaded_rows, warehouse.table_names(), _ALIGNED_SCHEMA
    ).join(source_rows, join_keys)
    return joined.select(
        *join_keys, resolve("op"), resolve("id"), "row_values", "dropped_values"
    )


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the raw work order table for delete records, using a projection and a filter."""
    columns = ("workorder_id", "account_id", "status", "amount", "updated", "loaded_at")
    warehouse = QueryInputs(spark, data_dir).warehouse("workorder_raw")
    return warehouse.scan(WORKORDERS, columns, F.col("op") == "D")


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table freshness: warn after 12 hours without a load, error after 24."""
    inputs = QueryInputs(spark, data_dir)
    return reports.freshness(
        inputs.read("warehouse_columns"), inputs.read("load_history"), NOW
    )


def sync_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report succeeded tables, failed tables and the status code per three-hour sync period."""
    return reports.sync_periods(QueryInputs(spark, data_dir).read("load_history"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each lake file was fully loaded into the warehouse exactly once."""
    inputs = QueryInputs(spark, data_dir)
    return reports.load_audit(inputs.read("lake_files"), inputs.read("load_history"))


def reconcile_lake_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and unexpected rows in the raw work order table per day."""
    inputs = QueryInputs(spark, data_dir)
    match_columns = ("workorder_id", "op", "updated", "status", "amount")
    return reports.reconcile(
        inputs.workorder_log(), inputs.read("workorder_raw"), match_columns
    )


def load_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each table's load duration by file size and estimate how much one sync can load."""
    inputs = QueryInputs(spark, data_dir)
    return reports.fit_duration_model(
        inputs.read("lake_files"), inputs.read("load_history")
    )
