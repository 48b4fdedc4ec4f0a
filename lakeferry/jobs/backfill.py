"""Rebuild raw tables from the lake. Existing data is kept until its replacement is verified."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.jobs.loading import finish_last_load, history_entries
from lakeferry.operators.raw import (
    ensure_op_column,
    op_first,
    with_load_time,
    cast_to_string,
)
from lakeferry.parallel import Outcomes, for_each_table
from lakeferry.plans.lake import assign_scan_groups, is_readable, maintenance_files
from lakeferry.plans.loads import unloaded_files
from lakeferry.sinks.raw_table import RawTable, raw_schema
from lakeferry.sinks.scratch import temporary_scratch
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.lake import Lake

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """A table's row counts before and after a backfill."""

    rows_before: int
    rows_after: int


def backfill_table(table: RawTable, source_df: DataFrame, now: datetime) -> LoadCounts:
    """Overwrite a table with its lake folder's rows, cast to strings and with a load timestamp."""
    counts = LoadCounts(_count_rows(table), source_df.count())
    raw_df = with_load_time(cast_to_string(ensure_op_column(source_df)), now)
    table.replace(raw_df, counts.rows_after, raw_schema(raw_df.columns))
    return _log_counts(table, counts)


def backfill_tables(
    lake: Lake,
    warehouse: Warehouse,
    now: datetime,
    table_name: str | None = None,
    deny_list: Sequence[str] = (),
) -> Outcomes:
    """Rebuild one or all tables from their lake folders and return `LoadCounts` per table.

    If a file's rows can't be read, the backfill of that table fails and leaves it unchanged.

    Files are added to the load history at the end so that the next sync doesn't append them again.
    No other job may therefore load these tables until the backfill has completed.
    """
    lake.complete_compactions()
    finish_last_load(lake, warehouse, now)
    files = maintenance_files(lake.listing(), deny_list)
    if table_name is not None:
        files = files.where(F.col("table_name") == table_name)
        if files.isEmpty():
            raise LookupError(
                f"no lake folder outside the deny list feeds {table_name}"
            )
    with temporary_scratch(lake.spark):
        return _rebuild_tables(lake, warehouse, lake.with_footers(files), now)


def _rebuild_tables(
    lake: Lake, warehouse: Warehouse, files: DataFrame, now: datetime
) -> Outcomes:
    files, scan_groups = assign_scan_groups(files)
    reader = lake.reader(files, "group")

    def rebuild_table(name: str) -> LoadCounts:
        table = warehouse.table(name)
        sources = [partial(reader.text_rows, group) for group in scan_groups[name]]
        columns = op_first(
            [
                column
                for group in scan_groups[name]
                for column in reader.column_names(group)
            ]
        )
        counts = LoadCounts(
            _count_rows(table), sum(map(reader.row_count, scan_groups[name]))
        )
        table.reload(sources, columns, now, counts.rows_after)
        return _log_counts(table, counts)

    results = for_each_table(rebuild_table, scan_groups)
    loaded_files = files.where(
        is_readable() & F.col("table_name").isin(list(results.succeeded))
    )
    unrecorded_files = unloaded_files(loaded_files, warehouse.read_history())
    warehouse.history.append(
        history_entries(unrecorded_files, now, F.col("footer_rows"))
    )
    return results


def _count_rows(table: RawTable) -> int:
    return table.read().count() if table.exists() else 0


def _log_counts(table: RawTable, counts: LoadCounts) -> LoadCounts:
    log.info("backfilled %s: %d rows before, %d after", table.path, *counts)
    return counts
