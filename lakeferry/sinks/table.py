"""Atomic writes to plain Parquet, which Spark's overwrite and append modes don't provide.

Data is first staged in a new directory (a "part") under `data/`. It is committed once the next
numbered manifest under `versions/` references that directory. A failure at any point leaves the
previous version readable, and there are no directory renames, which aren't atomic on object stores.
"""

import dataclasses
import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.columns import quoted
from lakeferry.sinks.files import get_file_system, unglobbed, unique_name
from lakeferry.sinks.scratch import writer_without_success_marker

# Maximum number of parts a table can have before `merge_small_parts` compacts them.
MAX_PARTS = 16

# Data to write. Multiple DataFrames are staged sequentially and committed together.
Rows = DataFrame | Iterable[DataFrame]


class VerificationError(RuntimeError):
    """The staged files don't contain the expected rows; nothing was replaced."""


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after this job read it; nothing was replaced."""


class Batch(NamedTuple):
    """An idempotency key for a write: a writer ID and its monotonically increasing position."""

    writer: str
    position: int

    @property
    def name(self) -> str:
        return f"{self.writer}-{self.position}"


@dataclasses.dataclass(frozen=True)
class Version:
    """The contents of a manifest: the schema, data directories and each writer's last batch.

    Version 0 means the table doesn't exist yet. `partitioning` is a low-cardinality SQL
    expression, such as a date, by which every data directory is partitioned.
    """

    number: int = 0
    schema: StructType = dataclasses.field(default_factory=StructType)
    parts: Sequence[str] = ()
    progress: Mapping[str, int] = dataclasses.field(default_factory=dict)
    partitioning: str | None = None

    def has(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        last_position = self.progress.get(batch.writer) if batch else None
        return last_position is not None and last_position >= batch.position


def as_frames(data: Rows) -> Iterable[DataFrame]:
    return [data] if isinstance(data, DataFrame) else data


def bucket_partitioning(key: str, num_buckets: int) -> str:
    """Return a `partitioning` expression that hashes `key` evenly into buckets."""
    return f"pmod(xxhash64(string({quoted(key)})), {num_buckets})"


def verify_count(staged_df: DataFrame, expected_rows: int, target: str) -> None:
    """Raise `VerificationError` if the staged row count differs from `expected_rows`."""
    actual_rows = staged_df.count()
    if actual_rows != expected_rows:
        raise VerificationError(
            f"{target}: staged {actual_rows} rows, expected {expected_rows}"
        )


class Table:
    """A versioned Parquet table with atomic appends and overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = get_file_system(spark, path)
        self._latest = Version()
        self._committing = Lock()

    def version(self) -> Version:
        """Return the latest committed version."""
        if (number := self._last_number()) > self._latest.number:
            self._latest = self._read_version(number)
        return self._latest

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of `version` (default: latest). Later writes don't affect the result."""
        version = self._existing(version)
        return self._scan(version.schema, version.parts)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `df` belong to, pruning all others."""
        version = self._existing()
        parts = version.parts
        if version.partitioning:
            partition_values = (
                df.selectExpr(f"string({version.partitioning})").distinct().collect()
            )
            paths = (
                f"{self._folder(p)}/partition={v}"
                for p in parts
                for (v,) in partition_values
            )
            parts = list(filter(self._files.exists, paths))
        return self._scan(version.schema, parts)

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows appended by `batch`, which should be the latest batch."""
        return self._scan(self.version().schema, self.folders_of(batch))

    def folders_of(self, batch: Batch) -> list[str]:
        """Return the data directories appended by `batch`, which should be the latest batch."""
        parts = self.version().parts
        return [
            self._folder(part) for part in parts if part.startswith(f"{batch.name}-")
        ]

    def folders(self, version: Version) -> list[str]:
        """Return the fully qualified data directories of `version`."""
        return [self._files.qualified(self._folder(part)) for part in version.parts]

    def replaced_folders(self) -> dict[str, datetime]:
        """Map superseded data directories to when they were replaced, excluding adopted data."""
        replaced, previous_parts = {}, set()
        for number in range(1, self.version().number + 1):
            parts = {
                part
                for part in self._read_version(number).parts
                if not _is_adopted(part)
            }
            for part in previous_parts - parts:
                folder = self._files.qualified(self._folder(part))
                replaced[folder] = self._files.modified_at(self._pointer(number))
            previous_parts = parts
        return {
            folder: ts for folder, ts in replaced.items() if self._files.exists(folder)
        }

    def adopt(self, parquet_path: str, schema: StructType | None = None) -> None:
        """Create the table from existing Parquet data, which is never copied or modified."""
        schema = schema or self.spark.read.parquet(unglobbed(parquet_path)).schema
        self._commit(
            Version(), schema=schema, parts=[self._files.qualified(parquet_path)]
        )

    def append(
        self,
        data: Rows,
        batch: Batch | None = None,
        schema: StructType | None = None,
        partitioning: str | None = None,
    ) -> None:
        """Append rows, retrying the commit if it conflicts with a concurrent write.

        A missing table is created in the same commit, using `partitioning` and `schema`. `schema`
        is required when passing multiple DataFrames.
        """
        if self.version().has(batch):
            return
        if self.exists():
            partitioning = self.version().partitioning
        schema = schema or data.schema
        prefix = batch.name if batch else "rows"
        parts = [self._stage(df, prefix, partitioning) for df in as_frames(data)]
        progress = {batch.writer: batch.position} if batch else {}
        while not (base := self.version()).has(batch):
            _check_types(schema, base.schema, self.path)
            with suppress(ConcurrentWriteError):
                self._commit(
                    base,
                    schema=base.schema or schema,
                    parts=[*base.parts, *parts],
                    partitioning=partitioning,
                    progress={**base.progress, **progress},
                )
                return

    def replace(
        self,
        data: Rows,
        expected_rows: int | None = None,
        schema: StructType | None = None,
        base: Version | None = None,
    ) -> Version:
        """Overwrite the table: stage the data, verify `expected_rows` if given, then commit.

        `base` is the version the new data was derived from. If the table has changed since, this
        raises `ConcurrentWriteError` to prevent a lost update.
        """
        base, schema = base or self.version(), schema or data.schema
        parts = [self._stage(df, "full", base.partitioning) for df in as_frames(data)]
        if expected_rows is not None:
            verify_count(self._scan(schema, parts), expected_rows, self.path)
        return self._commit(base, schema=schema, parts=parts)

    def truncate(self) -> None:
        """Remove all rows, keeping the schema."""
        self.replace(self.read().limit(0), schema=self.version().schema)

    def merge_small_parts(
        self,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
        limit_bytes: float = math.inf,
    ) -> None:
        """Compact the most recent parts into one, to keep reads fast after many small batches.

        A part larger than all later parts combined is skipped to limit write amplification.
        """
        base = self.version()
        if len(base.parts) <= MAX_PARTS:
            return
        sizes = [
            self._files.size(self._folder(part))
            for part in base.parts[-MAX_PARTS - 1 :]
        ]
        if max(sizes) >= limit_bytes:
            return
        while len(sizes) > 2 and sizes[0] > sum(sizes[1:]):
            sizes.pop(0)
        df = self._scan(self._file_schema(base), base.parts[-len(sizes) :])
        df = reduce(df) if reduce else df.hint("rebalance")
        compacted_part = self._stage(df, "merged", base.partitioning)
        # On a commit conflict, the next call retries the compaction.
        with suppress(ConcurrentWriteError):
            self._commit(base, parts=[*base.parts[: -len(sizes)], compacted_part])

    def _read_version(self, number: int) -> Version:
        manifest = json.loads(self._files.read_text(self._pointer(number)))
        return Version(number, StructType.fromJson(manifest.pop("schema")), **manifest)

    def _last_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so no directory listing is needed.
        """
        number, step = self._latest.number, 1
        while self._files.exists(self._pointer(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * self._files.exists(self._pointer(number + step))
        return number

    def _existing(self, version: Version | None = None) -> Version:
        if not (version := version or self.version()).number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return version

    def _file_schema(self, version: Version) -> StructType:
        return version.schema

    def _stage(self, df: DataFrame, prefix: str, partitioning: str | None) -> str:
        part = unique_name(prefix)
        writer = writer_without_success_marker(df)
        if partitioning:
            partitioned_df = df.withColumn("partition", F.expr(partitioning))
            writer = writer_without_success_marker(
                partitioned_df.hint("rebalance", "partition")
            )
            writer = writer.partitionBy("partition")
        writer.parquet(self._folder(part))
        return part

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        folders = [unglobbed(self._folder(part)) for part in parts]
        is_partitioned = self._latest.partitioning is not None
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=is_partitioned
        )

    def _commit(self, base: Version, **changes) -> Version:
        """Commit the version after `base`, raising `ConcurrentWriteError` if it already exists."""
        version = dataclasses.replace(base, number=base.number + 1, **changes)
        manifest = {
            "schema": version.schema.jsonValue(),
            "parts": version.parts,
            "progress": version.progress,
            "partitioning": version.partitioning,
        }
        with self._committing:
            try:
                self._files.create_text(
                    self._pointer(version.number), json.dumps(manifest)
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.path} was changed by another job"
                ) from error
            self._latest = version
        return version

    def _folder(self, part: str) -> str:
        return part if _is_adopted(part) else f"{self.path}/data/{part}"

    def _pointer(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"


class MergedTable(Table):
    """A keyed merge-on-read table, where merge cost scales with batch size, not table size.

    `combine` reduces rows to one per key and must be associative, like keeping the latest record
    or summing. Batches are stored separately and combined at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        partitioning: str | None = None,
    ):
        super().__init__(spark, path)
        self.partitioning = partitioning
        self.combine = combine

    def read(self, version: Version | None = None) -> DataFrame:
        version = self._existing(version)
        df = super().read(version)
        return self.combine(df) if len(version.parts) > 1 else df

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, scanning only their partitions."""
        return self.combine(
            self.read_near(keys).join(keys.distinct(), keys.columns, "left_semi")
        )

    def merge(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Merge a batch of rows into the table."""
        self.append(self.combine(df), batch, partitioning=self.partitioning)
        self.merge_small_parts(self.combine)


def _is_adopted(part: str) -> bool:
    return "/" in part


def _check_types(incoming: StructType, existing: StructType, path: str) -> None:
    old, new = (
        {f.name: f.dataType.simpleString() for f in s} for s in (existing, incoming)
    )
    if mismatched_columns := [
        name for name in new if old.get(name, new[name]) != new[name]
    ]:
        raise TypeError(
            f"{path} stores {', '.join(mismatched_columns)} with another type"
        )
