"""Shared test helpers."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.schemas import SCHEMAS
from lakeferry.session import build_session

NOW = datetime(2024, 3, 16)

Rows = Iterable[Sequence | Mapping]


class Stopped(Exception):
    """Raised to simulate a process being killed mid-run."""


def create_local_session(base_dir: Path) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    spark = build_session("local[*]", config)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def ago(**duration) -> datetime:
    return NOW - timedelta(**duration)


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from tuples or mappings, treating missing keys as null.

    `schema` is either a DDL string or a table name in `SCHEMAS`.
    """
    return spark.createDataFrame(_to_arrow_table(schema, rows), _parse_schema(schema))


def write_parquet(
    path: Path, schema: str, rows: Rows, modified_at: datetime | None = None
) -> None:
    """Write a single Parquet file without Spark to simulate an external producer."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    if modified_at:
        set_modified(path, modified_at)


def set_modified(path: Path, modified_at: datetime) -> None:
    seconds = modified_at.replace(tzinfo=UTC).timestamp()
    os.utime(path, (seconds, seconds))


def local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def get_compression_codecs(directory: Path) -> set[str]:
    """Return the compression codecs of the non-empty Parquet files under `directory`."""
    footers = (pq.read_metadata(path) for path in directory.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate `expression` with `values` as the `value` column, preserving input order."""
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return [plain(row[1]) for row in sorted(df.select("place", expression).collect())]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def stopped_at(owner: type, method: str, when=lambda *_: True) -> Iterator[None]:
    """Patch `method` to raise `Stopped` on calls matching `when`, and assert the block fails."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise Stopped
        return original(*args, **kwargs)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert (
        "Stopped" in f"{exc_info.value!r} {exc_info.value} {exc_info.value.__cause__!r}"
    )


@dataclass
class JobMetrics:
    """Input and shuffle row counts, and the highest peak execution memory of any stage."""

    rows_read: int = 0
    rows_shuffled: int = 0
    peak_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the Spark jobs run in the block. They are populated when it exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session, skipped stages are the first to be evicted from the status store.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
            metrics.peak_memory = max(metrics.peak_memory, stage.peakExecutionMemory())


def run_sql(tables_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `tables_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def plain(value):
    """Recursively convert Spark or DuckDB rows and structs to tuples, and arrays to lists."""
    if isinstance(value, Row | tuple):
        return tuple(map(plain, value))
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return list(map(plain, value)) if isinstance(value, list) else value


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` has exactly the expected rows, in any order, with a tolerance for floats."""
    actual_rows = _sort_rows(df.collect())
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got!r:.600}\n{want!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows!r:.600}"


def assert_matches_sql(df: DataFrame, tables_dir: str | Path, sql: str) -> None:
    columns, rows = run_sql(tables_dir, sql)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, rows)


def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(SCHEMAS.get(schema, schema))


def _to_arrow_table(schema: str, rows: Rows) -> pa.Table:
    struct = _parse_schema(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by a null-safe key, excluding float columns so rounding can't affect the order."""
    return sorted(
        map(plain, rows), key=lambda row: repr([v for v in row if not _is_float(v)])
    )


def _is_float(value) -> bool:
    return isinstance(value, float)


def _values_match(got, want) -> bool:
    if _is_float(got) and _is_float(want):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
