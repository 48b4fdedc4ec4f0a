"""Date-partitioned Parquet sinks with idempotent appends, deduplicated by key.

A duplicate row lands in the same partition as the original, so the output itself serves as the
deduplication state and only the keys in affected partitions need to be read. This also recovers
from partial writes: a rerun appends only the missing rows.
"""

import math
import secrets
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate
from posixpath import dirname
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.operators.ordered import range_index
from lakeferry.parallel import parallel_map
from lakeferry.session import shuffle_task_count
from lakeferry.sinks.files import get_file_system, encode_path_segment, unglobbed
from lakeferry.sinks.scratch import writer_without_success_marker

DAILY_PARTITIONS = ("year", "month", "day")
HOURLY_PARTITIONS = (*DAILY_PARTITIONS, "hour")

# The minimum work that justifies another task, and therefore another output file.
_PARTITIONS_PER_TASK = 4
_ROWS_PER_TASK = 50_000
# Hadoop's output committer commits everything in the temporary folder for this attempt id.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


class PartitionStats(NamedTuple):
    """The row count and min/max of the first key column for one partition of a write."""

    rows: int
    least: Any
    greatest: Any


# Statistics for each partition affected by a write, keyed by partition values.
AffectedPartitions = Mapping[tuple, PartitionStats]


def with_date_parts(
    df: DataFrame, timestamp_col: str, parts: Sequence[str] = DAILY_PARTITIONS
) -> DataFrame:
    """Add the date `parts` of a timestamp column as zero-padded string columns."""
    widths = {part: 4 if part == "year" else 2 for part in parts}
    return df.withColumns(
        {
            part: F.lpad(F.extract(F.lit(part), timestamp_col), widths[part], "0")
            for part in parts
        }
    )


class PartitionedOutput:
    """Snappy Parquet output with Hive-style partitioning by `parts`. One writer at a time."""

    def __init__(
        self, spark: SparkSession, path: str, parts: Sequence[str], keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.parts = list(parts)
        self.keys = list(keys)
        self._files = get_file_system(spark, path)

    def touched_by(self, df: DataFrame) -> AffectedPartitions:
        """Compute statistics for each output partition that `df` has rows for."""
        key = self.keys[0]
        stats = (
            df.groupBy(*self.parts).agg(F.count("*"), F.min(key), F.max(key)).collect()
        )
        return {row[:-3]: PartitionStats(*row[-3:]) for row in stats}

    def append_new(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        touched: AffectedPartitions | None = None,
    ) -> None:
        """Append one row for each key that is not already in the output.

        `df` is scanned twice, or once if the caller passes the affected partitions as `touched`.
        `transform` is applied last and converts the rows to their output format.
        """
        touched = self.touched_by(df) if touched is None else touched
        if not touched:
            return
        if self._files.exists(self.path):
            df = df.join(self._stored_keys(df, touched), self.keys, "left_anti")
        # Range partitioning writes one file per small partition and splits large ones across tasks.
        total_rows = sum(stats.rows for stats in touched.values())
        estimated_tasks = max(
            len(touched) / _PARTITIONS_PER_TASK, total_rows / _ROWS_PER_TASK
        )
        num_tasks = min(math.ceil(estimated_tasks), shuffle_task_count(self.spark))
        df = df.withColumn("_range", self._range_of(df, touched, num_tasks))
        # Duplicates are co-located in the same range, so deduplication needs no extra shuffle.
        dedup_cols = [*self.parts, *self.keys, "_range"]
        df = (
            df.repartitionById(num_tasks, "_range")
            .dropDuplicates(dedup_cols)
            .drop("_range")
        )
        self._write(transform(df) if transform else df)

    def read(self, schema: str | StructType) -> DataFrame:
        """Read the output. Declare partition columns as strings to preserve their zero padding."""
        return self.spark.read.schema(schema).parquet(*self._existing([self.path]))

    def _range_of(
        self, df: DataFrame, touched: AffectedPartitions, num_ranges: int
    ) -> Column:
        """Assign each row to one of `num_ranges` equal-sized ranges by partition and key hash.

        Bounds come from the known row counts; `repartitionByRange` would rescan `df` to sample it.
        """
        hash_fraction = F.pmod(F.xxhash64(*self.keys), F.lit(2**32)) / 2**32
        return range_index(
            df,
            [*self.parts, hash_fraction],
            list(_balanced_range_bounds(touched, num_ranges)),
        )

    def _stored_keys(self, df: DataFrame, touched: AffectedPartitions) -> DataFrame:
        """Read stored keys `df` may duplicate. Files are sorted, so a range filter skips most."""
        folders = self._existing([self._folder(values) for values in touched])
        stored_df = self.spark.read.schema(df.select(*self.keys).schema).parquet(
            *folders
        )
        non_null_stats = [
            stats for stats in touched.values() if stats.least is not None
        ]
        min_key = min((stats.least for stats in non_null_stats), default=None)
        max_key = max((stats.greatest for stats in non_null_stats), default=None)
        return stored_df.where(F.col(self.keys[0]).between(min_key, max_key))

    def _existing(self, folders: Sequence[str]) -> list[str]:
        return [unglobbed(folder) for folder in folders if self._files.exists(folder)]

    def _folder(self, values: Sequence) -> str:
        return "/".join(
            [self.path, *(f"{p}={value}" for p, value in zip(self.parts, values))]
        )

    def _write(self, df: DataFrame) -> None:
        # Use a random attempt id; the default would also commit files left behind by a killed run.
        writer = writer_without_success_marker(df).option(
            _ATTEMPT_ID_KEY, secrets.randbits(31)
        )
        writer.parquet(self.path, "append", self.parts, compression="snappy")


class ErrorOutput(PartitionedOutput):
    """Dead-letter output for undelivered responses, in `ENTITY/year=/month=/day=/ERROR_TYPE`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_parts: Sequence[str] = DAILY_PARTITIONS,
    ):
        super().__init__(
            spark, path, [*date_parts, "error_type", "entity"], ["response_id"]
        )

    def read(self, schema: str) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return reader.parquet(*self._existing([self.path]), recursiveFileLookup=True)

    def _folder(self, values: Sequence) -> str:
        *date_values, error_type, entity = values
        date_segments = (
            f"{part}={value}" for part, value in zip(self.parts, date_values)
        )
        return "/".join(
            [self.path, encode_path_segment(entity), *date_segments, error_type]
        )

    def _write(self, df: DataFrame) -> None:
        """Stage the files and then move them, since Spark only writes `name=value` folders."""
        routed_df = df.withColumn("route", F.hex(F.concat_ws(",", *self.parts)))
        with self._files.temporary_folder(self.path, "_staging") as staging_dir:
            writer_without_success_marker(routed_df).parquet(
                staging_dir, "append", "route", compression="snappy"
            )
            route_dirs = [
                f"{staging_dir}/{name}" for name in self._files.names(staging_dir)
            ]
            parallel_map(self._move_into_place, route_dirs)

    def _move_into_place(self, route_dir: str) -> None:
        route = bytes.fromhex(route_dir.rpartition("=")[2]).decode()
        target = self._folder(route.split(",", len(self.parts) - 1))
        if self._files.exists(target):
            for name in self._files.names(route_dir):
                self._files.move(f"{route_dir}/{name}", f"{target}/{name}")
        else:
            self._files.make_folder(dirname(target))
            self._files.move(route_dir, target)


def _balanced_range_bounds(
    touched: AffectedPartitions, num_ranges: int
) -> Iterator[tuple]:
    """Yield the lower bound of each range after the first: partition values and a row fraction."""
    # Sort nulls first to match Spark's ordering.
    sorted_partitions = sorted(
        touched, key=lambda values: [(value is not None, value) for value in values]
    )
    end_offsets = list(accumulate(touched[values].rows for values in sorted_partitions))
    for range_id in range(1, num_ranges):
        start = range_id * end_offsets[-1] // num_ranges
        index = bisect_right(end_offsets, start)
        yield *sorted_partitions[index], 1 - (end_offsets[index] - start) / touched[
            sorted_partitions[index]
        ].rows
