"""Pending loads and schema changes between the lake and the warehouse."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import names
from lakeferry.plans.lake import is_historic, is_readable
from lakeferry.plans.schema import raw_names, table_definitions


def was_loaded() -> Column:
    """Return whether a load history row records a successful load."""
    return F.col("outcome") == "loaded"


def has_failed() -> Column:
    """Return whether a load history row records a failed load."""
    return F.col("outcome") == "failed"


def unloaded_files(files: DataFrame, history: DataFrame) -> DataFrame:
    """Return the files that have not been successfully loaded into the warehouse."""
    return files.join(_loaded_file_ids(history), "file_id", "left_anti")


def filter_to_existing_tables(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the data files whose target table exists in the warehouse."""
    return files.join(catalog, "table_name", "left_semi")


def pending_files(
    files: DataFrame, catalog: DataFrame, history: DataFrame, now: datetime
) -> DataFrame:
    """Return the recent, not yet loaded files of existing tables."""
    return unloaded_files(
        filter_to_existing_tables(files.where(~is_historic(now)), catalog), history
    )


def unregistered_tables(
    files: DataFrame, loaders: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the tables without a registered loader, with a summary of their file backlog."""
    backlog = files.groupBy(
        "table_name", names.loader_name("table_name").alias("loader_name")
    ).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("modified_at").alias("oldest_file_at"),
    )
    return (
        backlog.join(_registered_tables(loaders), "loader_name", "left_anti")
        .join(table_definitions(catalog), "table_name", "left")
        .select(*backlog.columns, F.isnotnull("last_ordinal").alias("table_exists"))
    )


def sync_plan(
    latest_files: DataFrame, catalog: DataFrame, loaders: DataFrame
) -> DataFrame:
    """Derive each table's `action`, `new_columns` and `loader_action` from its latest file.

    A new table gets all of that file's columns. An existing table gets its missing columns in
    sorted order. Columns are compared by name rather than count, so renames are also detected.
    """
    is_new = F.isnull("column_names")
    required_cols = raw_names()
    missing_cols = F.sort_array(F.array_except(required_cols, "column_names"))
    action = (
        F.when(~is_readable(), "failed")
        .when(is_new, "created")
        .when(F.size(missing_cols) > 0, "altered")
        .otherwise("unchanged")
    )
    loader_action = (
        F.when(~is_readable(), "none")
        .when(F.isnull("registered"), "created")
        .when(action == "altered", "replaced")
        .otherwise("none")
    )
    return (
        latest_files.withColumn("loader_name", names.loader_name("table_name"))
        .join(table_definitions(catalog), "table_name", "left")
        .join(_registered_tables(loaders), "loader_name", "left")
        .select(
            "table_name",
            "loader_name",
            F.when(is_new, required_cols).otherwise(missing_cols).alias("new_columns"),
            action.alias("action"),
            loader_action.alias("loader_action"),
        )
    )


def with_dropped_value_count(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep lake rows of existing tables and count `dropped_values` that have no target column."""

    def is_dropped(cell: Column) -> Column:
        return cell["val"].isNotNull() & ~F.array_contains("column_names", cell["name"])

    # Safe to broadcast: one row per table, which the warehouse already holds in memory.
    joined_df = df.join(F.broadcast(table_definitions(catalog)), "table_name")
    return joined_df.withColumn("dropped_values", F.size(F.filter("cells", is_dropped)))


def _loaded_file_ids(history: DataFrame) -> DataFrame:
    return history.where(was_loaded()).select("file_id").distinct()


def _registered_tables(loaders: DataFrame) -> DataFrame:
    normalized_name = F.upper("loader_name").alias("loader_name")
    return loaders.select(normalized_name, F.lit(True).alias("registered")).distinct()
