"""Tests that streams match their reference queries regardless of batching, row order or restarts.

Each test delivers the input tables in three random batches. The stream is restarted for every
batch, and a failure is injected at a critical point during the second.
"""

import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakeferry.jobs.current import Replica
from lakeferry.plans.lake import data_files
from lakeferry.queries.expected import expected_sql
from lakeferry.sinks.files import FileSystem
from lakeferry.sinks.raw_table import RawTable
from lakeferry.sinks.table import Table
from lakeferry.sources.tables import Tables
from lakeferry.streaming import monitors, replication
from lakeferry.streaming.drift import ingest_in_file_order
from lakeferry.streaming.ingest import ingest_rows
from tests.support import (
    NOW,
    ago,
    assert_matches_sql,
    assert_rows,
    data_dir,
    create_df,
    stopped_at,
    write_parquet,
)

NUM_PARTS = 3


class IncrementalFileSource(Tables):
    """A file source that delivers the rows of the given tables in batches."""

    def __init__(self, spark, folder: Path):
        super().__init__(spark, str(folder / "feed"))
        self.whole = Tables(spark, data_dir("sf0.001"))
        self.root = str(folder / "state")
        self.checkpoint = str(folder / "checkpoint")

    def play(
        self,
        table_names: list[str],
        run_stream: Callable[[], object],
        failure_point: tuple,
    ) -> None:
        for part in range(NUM_PARTS):
            for name in table_names:
                arrow_table = pq.read_table(self.whole.path(name))
                indices = random.Random(name).sample(
                    range(len(arrow_table)), len(arrow_table)
                )
                Path(self.path(name)).mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    arrow_table.take(indices[part::NUM_PARTS]),
                    f"{self.path(name)}/{part}.parquet",
                )
            if part == 1:
                with stopped_at(*failure_point):
                    run_stream()
            else:
                run_stream()

    def check(self, result_df, query_name: str) -> None:
        """Assert that `result_df` matches the reference query, comparing only the result's columns."""
        sql = f"SELECT {', '.join(result_df.columns)} FROM ({expected_sql(query_name)})"
        assert_matches_sql(result_df, self.whole.folder, sql)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a file source, with table parts merged eagerly so restarts also cover merged tables."""
    monkeypatch.setattr("lakeferry.sinks.table.MAX_PARTS", 1)
    return IncrementalFileSource(spark, tmp_path)


def before_commit_to(table_name: str) -> tuple:
    return Table, "_commit", lambda table, *_: table.path.endswith(table_name)


def test_replica(spark, feed):
    def run_stream():
        snapshot_df = feed.whole.read("workorder_snapshot")
        changes_df = feed.stream("workorder_changes")
        replica = Replica(spark, feed.root, "workorder_id")
        replication.apply_change_stream(
            snapshot_df, changes_df, replica, feed.checkpoint
        )

    feed.play(["workorder_changes"], run_stream, before_commit_to(feed.root))
    current_df = Replica(spark, feed.root, "workorder_id").live_rows()
    feed.check(current_df.drop("change_id", "op", "landed_at"), "cdc_current_state")


def test_account_totals(spark, feed):
    def run_stream():
        snapshot_df = feed.whole.read("workorder_snapshot")
        changes_df = feed.stream("workorder_changes")
        replication.AccountTotals(spark, feed.root).follow(snapshot_df, changes_df)

    feed.play(["workorder_changes"], run_stream, before_commit_to("workorders"))
    feed.check(
        replication.AccountTotals(spark, feed.root).read(), "stream_account_totals"
    )


def test_deduplicates_replayed_changes(spark, feed):
    def run_stream():
        changes_df = feed.stream("workorder_changes")
        replication.deduplicate_changes(
            changes_df, Table(spark, feed.root), feed.checkpoint
        )

    feed.play(["workorder_changes"], run_stream, (Table, "read_batch"))
    feed.check(
        Table(spark, feed.root).read().drop("fingerprint"), "stream_drop_replays"
    )


@pytest.mark.parametrize(
    ("query", "monitor", "names", "last_output"),
    [
        ("stream_change_counts", monitors.ChangeCounts, "workorder_changes", "hours"),
        ("stream_api_error_rates", monitors.ErrorRates, "api_responses", "windows"),
        ("stream_delivery_bursts", monitors.DeliveryBursts, "api_responses", "slots"),
        (
            "stream_file_load_match",
            monitors.FileLoadMatch,
            "lake_files load_history",
            "matches",
        ),
    ],
)
def test_monitor(spark, feed, query, monitor, names, last_output):
    def run_stream():
        monitor(spark, feed.root).follow(*map(feed.stream, names.split()))

    feed.play(names.split(), run_stream, before_commit_to(last_output))
    feed.check(monitor(spark, feed.root).read(), query)


class TestLakeRows:
    """Schema drift tests: an added column, a dropped and re-added column, and a case-only rename."""

    CELLS = {
        1: [("site", "a"), ("note", "first")],
        2: [("weather", "rain"), ("note", "second")],
        3: [("weather", None)],
        4: [("site", "b"), ("Note", "fourth")],
    }
    COLUMNS = ["loaded_at", "Op", "updated", "id", "site", "note", "weather", "Note"]
    ROWS = [
        (1, "a", "first", None, None),
        (2, None, "second", "rain", None),
        (3, None, None, None, None),
        (4, "b", None, None, "fourth"),
    ]

    @pytest.fixture
    def files(self, spark):
        paths = {
            file_id: f"lake/visits/{9 - file_id}.parquet" for file_id in self.CELLS
        }
        paths |= {5: "lake/other/1.parquet", 6: "lake/visits/no data file"}
        listing = [
            (file_id, path, 1, ago(hours=9 - file_id))
            for file_id, path in paths.items()
        ]
        return data_files(create_df(spark, "lake_files", listing))

    def arrive(self, feed, *file_ids):
        rows = [
            (file_id, 1, "U", NOW, 7, self.CELLS.get(file_id, []))
            for file_id in file_ids
        ]
        write_parquet(
            Path(feed.path("lake_rows")) / f"{file_ids[0]}.parquet", "lake_rows", rows
        )

    def assert_loaded(self, table):
        loaded_df = table.read_with_lineage().select(
            "_file_id", "site", "note", "weather", "Note_"
        )
        assert_rows(loaded_df, self.ROWS)

    def test_ingests_rows_into_each_table_exactly_once(self, feed, files, warehouse):
        def run_stream():
            ingest_rows(
                feed.stream("lake_rows"), lambda: files, warehouse, feed.checkpoint
            )

        self.arrive(feed, 1, 5, 6, 99)
        with stopped_at(
            RawTable, "load", lambda table, *_: table.path.endswith("OTHER")
        ):
            run_stream()
        self.arrive(feed, 2, 3, 4)
        run_stream()
        self.assert_loaded(warehouse.table("VISITS"))
        other_df = (
            warehouse.table("OTHER")
            .read()
            .where(F.isnotnull("loaded_at"))
            .drop("loaded_at")
        )
        assert_rows(other_df, [("U", "2024-03-16 00:00:00.000000", "7")])

    def test_loads_earlier_files_before_evolving_schema(self, feed, files, warehouse):
        table = warehouse.table("VISITS")
        visit_files_df = files.where("folder = 'visits'")

        def run_stream(**options):
            stream_df = feed.stream("lake_rows")
            ingest_in_file_order(
                stream_df, lambda: visit_files_df, table, feed.checkpoint, **options
            )

        self.arrive(feed, 4, 2, 5, 1, 3)
        with pytest.raises(StreamingQueryException, match="cancelled"):
            run_stream(drain_limit=timedelta(0))
        assert (table.read().columns, table.read().count()) == (self.COLUMNS[:6], 0)

        with stopped_at(RawTable, "widen", lambda _, names: "Note" in names):
            run_stream()
        assert (table.read().columns, table.read().count()) == (self.COLUMNS[:7], 3)
        earlier_files = set(table.read().inputFiles())

        run_stream()
        assert [column.name for column in table.columns()] == self.COLUMNS
        assert earlier_files < set(table.read().inputFiles())
        self.assert_loaded(table)
