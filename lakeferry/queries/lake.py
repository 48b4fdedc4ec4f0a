"""Queries over the lake's tables, files, schemas and contents."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.jobs.manifest import write_manifest
from lakeferry.plans import lake as plans
from lakeferry.plans.schema import manifest_columns, raw_definitions
from lakeferry.queries.inputs import (
    NOW,
    SYNC_DENY_LIST,
    MAINTENANCE_DENY_LIST,
    QueryInputs,
)
from lakeferry.reports import lake as reports


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's folders with their sizes and their warehouse, loader and manifest names."""
    return plans.discover_tables(QueryInputs(spark, data_dir).read("lake_files"))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each folder's data files, newest first, flagging those older than seven days."""
    return plans.file_inventory(QueryInputs(spark, data_dir).read("lake_files"), NOW)


def select_and_exclude_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match folders against three include patterns and check the matches against the deny lists."""
    patterns = ("%", "quote%", "%Bands")
    listing = QueryInputs(spark, data_dir).read("lake_files")
    return plans.select_tables(listing, patterns, SYNC_DENY_LIST, MAINTENANCE_DENY_LIST)


def latest_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a raw table definition from the schema of each folder's latest file."""
    return raw_definitions(QueryInputs(spark, data_dir).data_files())


def merged_folder_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged schema of each folder's files, with each column's completeness."""
    lake = QueryInputs(spark, data_dir).lake()
    return reports.merged_columns(lake.listing(), lake.rows())


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the YAML source manifest and return the columns that it lists."""
    inputs = QueryInputs(spark, data_dir)
    columns = manifest_columns(inputs.data_files())
    write_manifest(columns, f"{inputs.scratch}/sources.yml")
    return columns


def schema_drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when columns were added, dropped, re-added or retyped, based on file footers."""
    return reports.schema_drift(QueryInputs(spark, data_dir).read("lake_files"))


def duplicate_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that only duplicate an earlier file's rows, e.g. after a replication restart."""
    inputs = QueryInputs(spark, data_dir)
    return reports.duplicate_files(inputs.read("lake_files"), inputs.read("lake_rows"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lake column: nulls, empty values, max length and approximate distinct count."""
    return reports.column_profile(QueryInputs(spark, data_dir).lake().rows())


def rolling_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's distinct changed keys per day and per week, for sizing merges."""
    return reports.estimate_changed_keys(QueryInputs(spark, data_dir).lake().rows())
