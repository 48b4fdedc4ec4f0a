"""Intermediate results staged in the cluster's shared storage, so they survive executor loss."""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lakeferry.session import with_session_conf
from lakeferry.sinks.files import get_file_system, unglobbed, unique_name

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate files."""
    return f"{_temporary_root.get() or _shared_root(spark)}/{unique_name(prefix)}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate files created in this context on exit.

    DataFrames returned by jobs may read these files, so consume or save them before exiting.
    """
    root = _shared_root(spark)
    with get_file_system(spark, root).temporary_folder(root, "run") as folder:
        token = _temporary_root.set(folder)
        try:
            yield
        finally:
            _temporary_root.reset(token)


def writer_without_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips _SUCCESS, for output whose completion is tracked elsewhere."""
    return rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, to truncate lineage and get size statistics."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    writer_without_success_marker(rows).parquet(folder, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(unglobbed(folder))


class StagedPartitions:
    """Rows materialized once and partitioned by a string column, to be read by per-value jobs."""

    def __init__(self, rows: DataFrame, by: str):
        self._by = by
        # Partition by hash, since not every value is a valid directory name.
        self._stored = materialize(rows.withColumn("_route", F.xxhash64(by)), "_route")

    def all(self) -> DataFrame:
        return self._stored.drop("_route")

    def of(self, value: str) -> DataFrame:
        """Return the rows matching `value`, pruning all other partitions."""
        partition_filter = F.col("_route") == F.xxhash64(F.lit(value))
        return self._stored.where(partition_filter & (F.col(self._by) == value)).drop(
            "_route"
        )


@contextmanager
def split_by(
    rows: DataFrame, by: str, values: Sequence[str], open_files: int = 0
) -> Iterator[dict[str, DataFrame]]:
    """Yield a DataFrame for each of a few `values`, staged in one pass and deleted on exit.

    Unlike `StagedPartitions`, each DataFrame has its own size statistics for join planning. Tasks
    sort their rows before writing unless `open_files` exceeds the number of values.
    """
    spark = rows.sparkSession
    values_array = F.lit(list(values)).cast("array<string>")
    indexed_df = rows.withColumn("_part", F.array_position(values_array, F.col(by)))
    if open_files:
        conf_key = "spark.sql.maxConcurrentOutputFileWriters"
        indexed_df = with_session_conf(indexed_df, conf_key, str(open_files))
    fs = get_file_system(spark, root := _shared_root(spark))

    def read_partition(path: str) -> DataFrame:
        paths = [unglobbed(path)] if fs.exists(path) else []
        return spark.read.schema(rows.schema).parquet(*paths)

    with fs.temporary_folder(root, "split") as folder:
        if values:
            writer_without_success_marker(indexed_df).parquet(folder, "append", "_part")
        yield {
            value: read_partition(f"{folder}/_part={i}")
            for i, value in enumerate(values, 1)
        }


def iter_chunks(rows: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Yield materialized `rows` in chunks of up to roughly `chunk_size`, or nothing if empty."""
    num_chunks = math.ceil(rows.count() / chunk_size)
    if num_chunks == 1:
        yield rows
    elif num_chunks:
        chunk_id = F.pmod(F.xxhash64("*"), F.lit(num_chunks)).cast("string")
        staged = StagedPartitions(
            rows.withColumn("_chunk", chunk_id).hint("rebalance", "_chunk"), "_chunk"
        )
        yield from (staged.of(str(i)).drop("_chunk") for i in range(num_chunks))


def _shared_root(spark: SparkSession) -> str:
    """The library's part of `spark.checkpoint.dir`, which only a local session may leave unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_folder().name
    return f"{root.rstrip('/')}/lakeferry"


@cache
def _local_folder() -> TemporaryDirectory:
    """Return the temporary directory for local mode, which is deleted at interpreter exit."""
    return TemporaryDirectory(prefix="lakeferry-", ignore_cleanup_errors=True)
