"""Streaming ingestion that evolves the table schema at the exact file where schema drift occurs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from datetime import datetime, timedelta
from functools import partial
from threading import Event, Thread
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeferry.functions.clock import timestamp_ntz_lit, utc_now
from lakeferry.operators.cells import SHARED_COLUMNS, text_columns
from lakeferry.operators.raw import OP
from lakeferry.plans.lake import FILE_ORDER
from lakeferry.settings import SYNC_BUDGET
from lakeferry.sinks.files import unique_name
from lakeferry.sinks.raw_table import RawTable
from lakeferry.sinks.scratch import materialize
from lakeferry.sinks.table import Batch
from lakeferry.streaming.runner import run_batches

_CANCEL_INTERVAL_SECONDS = 0.01


class _SchemaDrift(NamedTuple):
    """A file's sort key (`place`) and the columns that the file introduces."""

    place: Column
    columns: list[str]


def ingest_in_file_order(
    rows: DataFrame,
    list_files: Callable[[], DataFrame],
    table: RawTable,
    checkpoint: str,
    every: timedelta | None = None,
    drain_limit: timedelta = SYNC_BUDGET,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Load a stream of one table's lake rows, oldest file first. `list_files` returns its data files.

    A micro-batch is split before each file that introduces a column new to the batch. Earlier files
    must finish loading within `drain_limit`, then the columns are added and loading resumes. Each
    segment is committed as a separate batch, so a restart resumes at the first uncommitted segment.
    """

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        sort_key = F.col("place")
        listing = list_files().select(
            "file_id", "footer", F.struct(*FILE_ORDER).alias("place")
        )
        batch_df = materialize(batch_df.join(listing.drop("footer"), "file_id"))
        drifts = _find_schema_drifts(batch_df, listing)
        for index, (drift, next_drift) in enumerate(zip(drifts, [*drifts[1:], None])):
            table.widen(drift.columns)
            segment = batch_df.where(sort_key >= drift.place)
            if next_drift:
                segment = segment.where(sort_key < next_drift.place)
            with _time_limit(table.spark, drain_limit) if next_drift else nullcontext():
                segment_batch = Batch(f"{batch.writer}.{index}", batch.position)
                table.load([partial(text_columns, segment)], clock(), segment_batch)

    return run_batches(rows, checkpoint, load_batch, every)


def _find_schema_drifts(rows: DataFrame, listing: DataFrame) -> list[_SchemaDrift]:
    """Return the schema drifts in file order, at most one per column."""
    footer_columns = F.filter(
        F.coalesce("footer.name", F.array()), lambda n: F.lower(n) != OP.lower()
    )
    column_names = F.concat(F.lit(list(SHARED_COLUMNS)), footer_columns, "in_cells")
    drifts = (
        rows.select("file_id", F.col("cells.name").alias("in_cells"))
        .distinct()
        .join(listing, "file_id")
        .select("place", F.posexplode(column_names).alias("position", "name"))
        .groupBy("name")
        .agg(F.min(F.struct("place", "position")).alias("first"))
        .groupBy("first.place")
        .agg(F.sort_array(F.collect_list(F.struct("first.position", "name")))["name"])
    )
    return [
        _SchemaDrift(F.struct(timestamp_ntz_lit(modified_at), F.lit(path)), columns)
        for (modified_at, path), columns in sorted(drifts.collect())
    ]


@contextmanager
def _time_limit(spark: SparkSession, limit: timedelta) -> Iterator[None]:
    """Cancel the block's Spark jobs once `limit` has elapsed, causing the block to fail."""
    sc = spark.sparkContext
    tag = unique_name("drain")
    finished = Event()

    def cancel_on_timeout() -> None:
        wait_seconds = limit.total_seconds()
        # The block may be between two jobs when the timeout expires, so keep cancelling.
        while not finished.wait(wait_seconds):
            sc.cancelJobsWithTag(tag)
            wait_seconds = _CANCEL_INTERVAL_SECONDS

    sc.addJobTag(tag)
    Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(tag)
