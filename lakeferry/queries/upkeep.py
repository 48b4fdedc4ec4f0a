"""Maintenance: lake compaction, and raw table backfills and repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.jobs import backfill, rebuild
from lakeferry.jobs.compaction import compact_lake
from lakeferry.operators.cells import SHARED_COLUMNS, count_non_null_values
from lakeferry.operators.frames import local_frame, union_all, read_and_union_tables
from lakeferry.operators.raw import LOADED_AT, OP
from lakeferry.plans import lake as plans
from lakeferry.plans.loads import was_loaded
from lakeferry.queries.inputs import NOW, MAINTENANCE_DENY_LIST, QueryInputs
from lakeferry.reports.loads import distinct_loads
from lakeferry.settings import FILESIZE_MB

TYPED_WORKORDER_SCHEMA = """op string, workorder_id bigint, priority smallint, amount decimal(12,2),
    billable boolean, due_date date, updated timestamp_ntz"""


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each folder's target file count and files saved at file sizes of 1 MB and 64 MB."""
    files = plans.maintenance_files(
        QueryInputs(spark, data_dir).read("lake_files"), MAINTENANCE_DENY_LIST
    )
    return plans.compaction_plan(files, (1, FILESIZE_MB))


def compact_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all folders not on the deny list; count files before and non-null values after."""
    lake = QueryInputs(spark, data_dir).lake()
    compacted = compact_lake(
        lake, deny_list=MAINTENANCE_DENY_LIST, rewrite_all=True
    ).or_raise()

    def count_values_per_row(folder: str) -> DataFrame:
        df = lake.folder(folder).read()
        return df.select(
            count_non_null_values(df.columns[len(SHARED_COLUMNS) :]).alias("filled")
        )

    after = (
        read_and_union_tables(
            spark, count_values_per_row, compacted, "folder string, filled int"
        )
        .groupBy("folder")
        .agg(F.count("*").alias("rows_after"), F.sum("filled").alias("values_after"))
    )
    files = plans.maintenance_files(lake.listing(), MAINTENANCE_DENY_LIST)
    before = plans.compaction_targets(files, FILESIZE_MB)
    return before.join(after, "folder", "left").fillna(0)


def backfill_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the broken raw work order table from the lake; count rows by op before and after."""
    inputs = QueryInputs(spark, data_dir)
    table = inputs.raw_workorders()
    before = table.read().select("op", F.lit(True).alias("is_old"))
    backfill.backfill_table(
        table, inputs.workorder_log().drop("change_id", "landed_at"), NOW
    )
    return (
        union_all([before, table.read()])
        .groupBy("op")
        .agg(
            F.count("is_old").alias("rows_before"),
            F.count_if(F.isnull("is_old")).alias("rows_after"),
            F.count_distinct("workorder_id").alias("keys_after"),
            F.count("channel").alias("channels_after"),
        )
    )


def backfill_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all tables not on the deny list from the lake; compare them with the load history."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse("load_history")
    before = (
        distinct_loads(warehouse.read_history().where(was_loaded()))
        .groupBy("table_name")
        .agg(F.sum("rows_loaded").alias("rows_before"))
    )
    lake = inputs.lake()
    rebuilt = backfill.backfill_tables(
        lake, warehouse, NOW, deny_list=MAINTENANCE_DENY_LIST
    ).or_raise()

    def get_data_columns(table_name: str) -> dict[str, str]:
        stored_names = warehouse.table(table_name).stored_names()
        return {
            name: stored_names[name]
            for name in stored_names
            if name not in (LOADED_AT, *SHARED_COLUMNS)
        }

    def count_values_per_row(table_name: str) -> DataFrame:
        non_null_count = count_non_null_values(get_data_columns(table_name).values())
        return (
            warehouse.table(table_name)
            .read()
            .select(OP, non_null_count.alias("filled"))
        )

    after = (
        read_and_union_tables(
            spark,
            count_values_per_row,
            rebuilt,
            f"table_name string, {OP} string, filled int",
        )
        .groupBy("table_name")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_if(F.col(OP) == "D").alias("deletes_after"),
            F.sum("filled").alias("values_after"),
        )
    )
    count_columns = ("rows_before", "rows_after", "deletes_after")
    table_columns = [
        (table_name, sorted(get_data_columns(table_name))) for table_name in rebuilt
    ]
    return (
        local_frame(
            spark, table_columns, "table_name string, data_columns array<string>"
        )
        .join(before, "table_name", "left")
        .join(after, "table_name", "left")
        .select("table_name", *count_columns, "data_columns", "values_after")
        .fillna(0)
    )


def retype_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw work order table with its load time cast to a timestamp and return it."""
    table = QueryInputs(spark, data_dir).raw_workorders()
    rebuild.retype_column(table, LOADED_AT, "TIMESTAMP_NTZ")
    return table.read()


def retype_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the load time in every table that needs it; compare catalog types before and after."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse("warehouse_columns")
    actions = rebuild.retype_tables(warehouse).or_raise()
    before = inputs.read("warehouse_columns").withColumnRenamed("data_type", "old_type")
    after = warehouse.catalog().withColumnRenamed("data_type", "new_type")
    return (
        before.join(after, ["table_name", "column_name", "ordinal"])
        .join(
            local_frame(spark, actions.items(), "table_name string, action string"),
            "table_name",
        )
        .select(
            "table_name", "column_name", "ordinal", "action", "old_type", "new_type"
        )
    )


def truncate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the raw work order table; return its columns with row counts before and after."""
    table = QueryInputs(spark, data_dir).raw_workorders()
    rows_before = table.read().count()
    table.truncate()
    rows_after = table.read().count()
    return local_frame(
        spark,
        [(*column, rows_before, rows_after) for column in table.columns()],
        "column_name string, ordinal int, data_type string, rows_before bigint, rows_after bigint",
    )


def raw_to_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw work orders to typed columns, reporting values that fail to convert."""
    inputs = QueryInputs(spark, data_dir)
    typed_table = inputs.table("typed")
    schema = StructType.fromDDL(TYPED_WORKORDER_SCHEMA)
    rebuild.build_typed_table(
        inputs.raw_workorders(), schema, typed_table, inputs.table("quarantine")
    )
    return typed_table.read()


def raw_table_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by repeated loads from the raw work order table and return it."""
    table = QueryInputs(spark, data_dir).raw_workorders()
    rebuild.deduplicate_table(table)
    return table.read()
