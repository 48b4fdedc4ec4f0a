"""Database replication to the lake using snapshots and change data capture (CDC)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.jobs.snapshot import settle_snapshot, snapshot_tables, timed_copy
from lakeferry.jobs.sync import sync_tables
from lakeferry.operators.frames import column_counts, read_and_union_tables
from lakeferry.operators.raw import align_schema, find_truncated_values
from lakeferry.queries.inputs import NOW, WORKORDERS, QueryInputs
from lakeferry.schemas import WORKORDER_KEY
from lakeferry.sinks.large_values import LargeValues
from lakeferry.sinks.scratch import materialize
from lakeferry.sources.database import ExportedDatabase
from lakeferry.streaming.replication import replicate_table

SOURCE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)

_COPY_STATS_SCHEMA = "table_name string, column_name string, ordinal int, row_count bigint, null_count bigint"


def snapshot_full_load(
    spark: SparkSession, data_dir: str, pattern: str = "%"
) -> DataFrame:
    """Snapshot the source database to the lake and return row and null counts for each column."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.new_lake()
    outcomes = snapshot_tables(
        ExportedDatabase(inputs, SOURCE_TABLES), lake, NOW, pattern
    )

    def compute_column_stats(table_name: str) -> DataFrame:
        null_count = F.col("row_count") - F.col("filled_rows")
        return column_counts(lake.folder(table_name).read()).withColumn(
            "null_count", null_count
        )

    return read_and_union_tables(
        spark, compute_column_stats, outcomes.or_raise(), _COPY_STATS_SCHEMA
    )


def replicate_snapshot_and_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the work order snapshot and change stream to a lake folder and return its rows."""
    inputs = QueryInputs(spark, data_dir)
    snapshot = inputs.read("workorder_snapshot")
    changes = inputs.stream("workorder_changes")
    log_key_types = dict.fromkeys([WORKORDER_KEY, "change_id"], "bigint")
    large_values = LargeValues(["notes"], inputs.table("cut_values"), log_key_types)
    return _replicate(inputs, snapshot, changes, large_values)


def replicate_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate work orders to Parquet, sync them to the warehouse, and count raw rows by op."""
    inputs = QueryInputs(spark, data_dir)
    _replicate(
        inputs, inputs.read("workorder_snapshot"), inputs.stream("workorder_changes")
    )
    warehouse = inputs.warehouse()
    sync_tables(inputs.new_lake(), warehouse, NOW)
    raw_workorders = warehouse.table(WORKORDERS).read()
    return raw_workorders.groupBy("op").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(WORKORDER_KEY).alias("workorders"),
        F.count("channel").alias("with_channel"),
        F.max("updated").alias("last_updated"),
    )


def snapshot_live_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a table in eight key ranges, make it point-in-time consistent, and cut over to CDC.

    Returns the lake folder's rows: the consistent snapshot and later changes, labeled by `phase`.
    """
    inputs = QueryInputs(spark, data_dir)
    primary_keys = {"workorder_snapshot": WORKORDER_KEY}
    database = ExportedDatabase(
        inputs, list(primary_keys), primary_keys, read_time="updated"
    )
    initial_copy = materialize(timed_copy(database, "workorder_snapshot"))
    cutover = settle_snapshot(
        initial_copy, inputs.read("workorder_changes"), WORKORDER_KEY
    )
    remaining_changes = cutover.remaining(inputs.stream("workorder_changes"))
    phase = F.when(F.isnull("op"), "snapshot").otherwise("changes")
    return _replicate(inputs, cutover.snapshot, remaining_changes).select(
        phase.alias("phase"), "*"
    )


def lob_truncation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List work order notes that replication truncates to 32 KB, with what is retained and lost."""
    change_log = QueryInputs(spark, data_dir).workorder_log()
    truncations = find_truncated_values(
        change_log, [WORKORDER_KEY, "change_id"], "notes"
    )
    return truncations.drop("column_name").withColumnRenamed("kept", "kept_notes")


def _replicate(
    inputs: QueryInputs,
    snapshot: DataFrame,
    changes: DataFrame,
    large_values: LargeValues | None = None,
) -> DataFrame:
    folder = inputs.new_lake().folder("workorders")
    checkpoint = f"{inputs.scratch}/checkpoint"
    changes = changes.drop("landed_at")
    replicate_table(
        snapshot.drop("landed_at"), changes, folder, checkpoint, large_values
    )
    return align_schema(folder.read(), changes.schema)
