"""Streaming ingestion from the lake into raw tables, with schema evolution for new columns."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeferry.functions import names
from lakeferry.functions.clock import utc_now
from lakeferry.jobs.loading import finish_last_load, load_files
from lakeferry.operators.cells import (
    SHARED_COLUMNS,
    collect_column_names_by_table,
    text_columns,
)
from lakeferry.parallel import for_each_table
from lakeferry.plans.lake import sync_files
from lakeferry.plans.loads import unloaded_files
from lakeferry.sinks.table import Batch, ConcurrentWriteError
from lakeferry.sinks.warehouse import RUNNING, Warehouse
from lakeferry.sources.exported_lake import stage_lake_rows
from lakeferry.sources.parquet_lake import ParquetLake
from lakeferry.streaming.runner import run_batches


def watch_lake(
    lake: ParquetLake,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
    deny_list: Sequence[str] = (),
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Load each Parquet file that arrives in the lake, creating tables and adding columns as needed.

    The stream contains file names rather than rows, so schema drift can't break it. It shares
    the load history with sync and refresh. If a table fails to load, or its loader is paused
    or stopped, its files are left for the next sync or refresh.
    """

    def load_batch(batch_df: DataFrame) -> None:
        last_load = finish_last_load(lake, warehouse, clock())
        eligible_files = _filter_files_by_loader_status(
            sync_files(lake.as_landed(batch_df), deny_list), warehouse
        )
        files = lake.with_footers(
            unloaded_files(eligible_files, warehouse.read_history())
        )
        load_files(lake, warehouse, files, clock(), after=last_load)

    def load_with_retry(batch_df: DataFrame, _batch: Batch) -> None:
        """Retry on a write conflict with a concurrent sync, reselecting the files not yet loaded."""
        while True:
            with suppress(ConcurrentWriteError):
                return load_batch(batch_df)

    return run_batches(lake.arrivals(), checkpoint, load_with_retry, every)


def ingest_rows(
    rows: DataFrame,
    list_files: Callable[[], DataFrame],
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Append a stream of lake rows to their files' raw tables, with exactly-once semantics.

    `list_files` returns the data files at the start of each batch; rows of other files are ignored.
    """

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        staged = stage_lake_rows(batch_df, list_files(), "table_name")
        now = clock()
        columns_by_table = collect_column_names_by_table(
            staged.all(), "table_name", "cells.name"
        )

        def append_to_table(name: str) -> None:
            source = partial(text_columns, staged.of(name))
            warehouse.table(name).load(
                [source], now, batch, [*SHARED_COLUMNS, *columns_by_table[name]]
            )

        for_each_table(append_to_table, columns_by_table).or_raise()

    return run_batches(rows, checkpoint, load_batch, every)


def _filter_files_by_loader_status(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Exclude files whose table has a paused or stopped loader."""
    inactive_loaders = warehouse.read_loaders().where(F.col("run_state") != RUNNING)
    join_condition = names.loader_name("table_name") == F.upper("loader_name")
    return files.join(inactive_loaders, join_condition, "left_anti")
