"""Subcommands that compact the lake and repair raw tables."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakeferry.cli.arguments import (
    add_deny_list_argument,
    add_job_subcommand,
    print_outcomes,
    print_report,
)
from lakeferry.functions.clock import utc_now
from lakeferry.jobs import rebuild
from lakeferry.jobs.backfill import backfill_tables
from lakeferry.jobs.compaction import compact_lake
from lakeferry.operators.raw import LOADED_AT
from lakeferry.reports.storage import replaced_files
from lakeferry.settings import FILESIZE_MB
from lakeferry.sinks.raw_table import RawTable
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.parquet_lake import ParquetLake


def add_jobs(subparsers) -> None:
    parser = add_job_subcommand(subparsers, compact, "lake")
    parser.add_argument("--folder", help="the one folder to compact (default: all)")
    parser.add_argument(
        "--filesize-mb", type=int, default=FILESIZE_MB, help="target file size"
    )
    parser.add_argument(
        "--warehouse", metavar="PATH", help="spare files that it has yet to load"
    )
    parser.add_argument(
        "--all-files", action="store_true", help="rewrite files of any size"
    )
    add_deny_list_argument(parser)

    parser = add_job_subcommand(subparsers, replaced, "lake", "warehouse")
    parser.add_argument(
        "--retention-days", type=float, default=7, help="default: %(default)s"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="new folder for a list of the files"
    )

    parser = add_job_subcommand(subparsers, backfill, "lake", "warehouse")
    add_deny_list_argument(parser)
    parser.add_argument("--table", help="the one table to rebuild (default: all)")

    parser = add_job_subcommand(subparsers, retype, "warehouse")
    parser.add_argument("--table", help="the one table to rebuild (default: all)")
    parser.add_argument("--column", default=LOADED_AT, help="default: %(default)s")
    parser.add_argument("--type", default="TIMESTAMP_NTZ", help="default: %(default)s")

    for job in (truncate, dedupe, consolidate):
        add_job_subcommand(subparsers, job, "warehouse").add_argument(
            "--table", required=True
        )


def compact(spark: SparkSession, options: Namespace) -> bool:
    """Rewrite lake folders of many small files into few large ones."""
    lake = ParquetLake(spark, options.lake)
    warehouse = Warehouse(spark, options.warehouse) if options.warehouse else None
    results = compact_lake(
        lake,
        options.filesize_mb,
        options.folder,
        options.deny,
        warehouse,
        options.all_files,
    )
    return print_outcomes(results)


def replaced(spark: SparkSession, options: Namespace) -> bool:
    """Report the replaced files that are past their retention, and so are safe to remove."""
    lake = ParquetLake(spark, options.lake)
    warehouse = Warehouse(spark, options.warehouse)
    files_df = replaced_files(
        lake, warehouse, timedelta(days=options.retention_days), utc_now()
    )
    if options.output:
        files_df.select("path").write.text(options.output)
    agg_exprs = F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    print_report(files_df.groupBy("store", "table_name").agg(*agg_exprs))
    return True


def backfill(spark: SparkSession, options: Namespace) -> bool:
    """Replace raw tables with the full contents of their lake folders."""
    lake = ParquetLake(spark, options.lake)
    warehouse = Warehouse(spark, options.warehouse)
    return print_outcomes(
        backfill_tables(lake, warehouse, utc_now(), options.table, options.deny)
    )


def retype(spark: SparkSession, options: Namespace) -> bool:
    """Rebuild raw tables with one column in another type."""
    if options.table:
        print(
            rebuild.retype_column(_table(spark, options), options.column, options.type)
        )
        return True
    warehouse = Warehouse(spark, options.warehouse)
    return print_outcomes(
        rebuild.retype_tables(warehouse, options.column, options.type)
    )


def truncate(spark: SparkSession, options: Namespace) -> bool:
    """Empty a raw table and keep its definition."""
    _table(spark, options).truncate()
    return True


def dedupe(spark: SparkSession, options: Namespace) -> bool:
    """Collapse the rows of a raw table that differ only in their load time."""
    rebuild.deduplicate_table(_table(spark, options))
    return True


def consolidate(spark: SparkSession, options: Namespace) -> bool:
    """Rewrite the many small loads of a raw table as one."""
    rebuild.compact_table(_table(spark, options))
    return True


def _table(spark: SparkSession, options: Namespace) -> RawTable:
    return Warehouse(spark, options.warehouse).table(options.table)
