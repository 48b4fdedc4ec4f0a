"""Subcommands that ingest a database into the lake and load the lake into the warehouse."""

import json
from argparse import Namespace
from pathlib import Path
from time import sleep

from pyspark.sql import SparkSession

from lakeferry.cli.arguments import (
    add_deny_list_argument,
    add_interval_argument,
    add_job_subcommand,
    print_outcomes,
    print_report,
)
from lakeferry.functions.clock import utc_now
from lakeferry.jobs import loading
from lakeferry.jobs.manifest import publish_tables, write_manifest
from lakeferry.jobs.replication import Replication, Selection
from lakeferry.jobs.snapshot import snapshot_tables
from lakeferry.jobs.sync import sync_tables
from lakeferry.plans.lake import data_files
from lakeferry.plans.schema import manifest_columns
from lakeferry.reports import loads
from lakeferry.settings import LARGE_VALUE_BYTES
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.database import JdbcDatabase, exported_schemas
from lakeferry.sources.parquet_lake import ParquetLake
from lakeferry.streaming.ingest import watch_lake


def add_jobs(subparsers) -> None:
    parser = add_job_subcommand(subparsers, snapshot, "lake")
    parser.add_argument(
        "--source",
        required=True,
        type=Path,
        help="JSON file with the JDBC url, keys and options",
    )
    parser.add_argument(
        "--pattern", default="%", help="tables to copy; %% stands for any text"
    )

    parser = add_job_subcommand(
        subparsers, replicate, "lake", "warehouse", "checkpoint"
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source", type=Path, help="JSON file with the JDBC url, keys and options"
    )
    source.add_argument(
        "--dump", metavar="PATH", help="root of SCHEMA/TABLE.parquet copies"
    )
    parser.add_argument(
        "--changes", required=True, metavar="PATH", help="root of SCHEMA/TABLE/"
    )
    parser.add_argument(
        "--schemas", default="%", help="schemas to take; %% stands for any text"
    )
    parser.add_argument(
        "--tables", default="%", help="tables to take; %% stands for any text"
    )
    parser.add_argument(
        "--keys", nargs="*", default=[], metavar="TABLE=KEY", help="default: id"
    )
    parser.add_argument(
        "--commit-time", default="updated", help="the changes' time column"
    )
    parser.add_argument(
        "--store-time-as", metavar="NAME", help="another name for it in the lake"
    )
    parser.add_argument(
        "--consistent", action="store_true", help="settle copies at one instant"
    )
    parser.add_argument(
        "--large", nargs="*", default=[], help="columns whose values are cut"
    )
    parser.add_argument(
        "--large-bytes", type=int, default=LARGE_VALUE_BYTES, help="where to cut"
    )
    add_interval_argument(parser)

    add_deny_list_argument(add_job_subcommand(subparsers, sync, "lake", "warehouse"))

    parser = add_job_subcommand(subparsers, watch, "lake", "warehouse", "checkpoint")
    add_deny_list_argument(parser)
    add_interval_argument(parser)

    add_job_subcommand(subparsers, refresh, "lake", "warehouse")
    add_job_subcommand(subparsers, freshness, "warehouse")
    add_job_subcommand(subparsers, manifest, "lake").add_argument(
        "--output", required=True, metavar="PATH"
    )

    parser = add_job_subcommand(subparsers, publish, "warehouse")
    parser.add_argument(
        "--database", required=True, help="the database that gets the names"
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="the manifest to write"
    )


def snapshot(spark: SparkSession, options: Namespace) -> bool:
    """Copy the tables of a database to the lake, replacing what was there."""
    source = _create_jdbc_database(spark, options)
    lake = ParquetLake(spark, options.lake)
    return print_outcomes(snapshot_tables(source, lake, pattern=options.pattern))


def replicate(spark: SparkSession, options: Namespace) -> bool:
    """Bring the selected tables' snapshots and changes through the lake into raw tables."""
    selection = Selection(
        options.schemas,
        options.tables,
        keys=dict(pair.split("=", 1) for pair in options.keys),
        commit_time=options.commit_time,
        stored_commit_time=options.store_time_as,
        consistent=options.consistent,
        large_columns=options.large,
        large_value_bytes=options.large_bytes,
    )
    root_paths = options.changes, options.lake, options.warehouse, options.checkpoint
    while True:
        if options.dump:
            schemas = exported_schemas(spark, options.dump)
        else:
            schemas = _create_jdbc_database(spark, options).schemas()
        succeeded = print_outcomes(
            Replication(spark, *root_paths, selection).run(schemas, utc_now())
        )
        if options.every is None:
            return succeeded
        sleep(options.every.total_seconds())


def sync(spark: SparkSession, options: Namespace) -> bool:
    """Create or widen the raw table of every lake folder and load what is outstanding."""
    report = sync_tables(
        *_create_lake_and_warehouse(spark, options), utc_now(), options.deny
    )
    print_report(report.tables)
    print(f"status {report.status_code}")
    return not report.failed


def watch(spark: SparkSession, options: Namespace) -> bool:
    """Load each new lake file as it arrives."""
    lake, warehouse = _create_lake_and_warehouse(spark, options)
    watch_lake(
        lake, warehouse, options.checkpoint, options.every, options.deny
    ).awaitTermination()
    return True


def refresh(spark: SparkSession, options: Namespace) -> bool:
    """Load the last seven days' files that were never loaded."""
    return print_outcomes(
        loading.refresh(*_create_lake_and_warehouse(spark, options), utc_now()).tables
    )


def freshness(spark: SparkSession, options: Namespace) -> bool:
    """Rate the age of each table's last load, and fail if one is older than 24 hours."""
    warehouse = Warehouse(spark, options.warehouse)
    freshness_df = loads.freshness(
        warehouse.catalog(), warehouse.read_history(), utc_now()
    )
    return all(row.freshness != "error" for row in print_report(freshness_df))


def manifest(spark: SparkSession, options: Namespace) -> bool:
    """Describe all lake tables in a YAML file for modelling tools."""
    lake = ParquetLake(spark, options.lake)
    write_manifest(
        manifest_columns(lake.with_footers(data_files(lake.listing()))), options.output
    )
    return True


def publish(spark: SparkSession, options: Namespace) -> bool:
    """Name all raw tables in Spark's catalog, from now on, and write their manifest."""
    publish_tables(
        Warehouse(spark, options.warehouse), options.database, options.output
    )
    return True


def _create_jdbc_database(spark: SparkSession, options: Namespace) -> JdbcDatabase:
    return JdbcDatabase(spark, **json.loads(options.source.read_text()))


def _create_lake_and_warehouse(
    spark: SparkSession, options: Namespace
) -> tuple[ParquetLake, Warehouse]:
    return ParquetLake(spark, options.lake), Warehouse(spark, options.warehouse)
