"""Tests for compaction, backfills, column type migrations and the manifest, using real Parquet files."""

import random
from datetime import UTC, timedelta
from threading import Barrier
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
import yaml
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from lakeferry.jobs import rebuild
from lakeferry.jobs.backfill import backfill_tables
from lakeferry.jobs.compaction import compact_folder, compact_lake
from lakeferry.jobs.current import write_current_tables
from lakeferry.parallel import TablesFailed
from lakeferry.plans.lake import data_files
from lakeferry.reports.loads import freshness, load_audit
from lakeferry.sinks.files import FileSystem
from lakeferry.sinks.raw_table import RawColumn
from lakeferry.sinks.scratch import materialize
from lakeferry.sinks.table import Table, verify_count
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.exported_lake import ExportedLake
from lakeferry.sources.lake import UnreadableFilesError
from lakeferry.streaming.ingest import watch_lake
from tests.lake_files import write_lake_file, write_corrupt_file
from tests.support import (
    NOW,
    ago,
    assert_rows,
    get_compression_codecs,
    create_df,
    local_path,
    stopped_at,
)


class TestCompaction:
    def test_folder_size_determines_output_file_count(self, spark, lake):
        rng = random.Random(4)
        folder = lake.folder("blobs")
        rows = [(number, rng.randbytes(1000)) for number in range(2500)]
        for part in range(10):
            write_lake_file(
                lake, f"blobs/{part}", "id int, content binary", rows[part::10]
            )
        compact_folder(spark, folder.path, filesize_mb=1)

        files = local_path(folder.path).glob("*.parquet")
        row_counts = [pq.read_metadata(path).num_rows for path in files]
        assert len(row_counts) == 2 and max(row_counts) - min(row_counts) <= 10
        assert get_compression_codecs(local_path(folder.path)) == {"GZIP"}
        assert not list(local_path(folder.staging).iterdir())
        assert_rows(folder.read(), rows)

    def test_preserves_values_across_schema_changes(self, lake):
        write_lake_file(lake, "t/1", "id int, code int", [(1, 7), (1, 7)], ago(hours=2))
        write_lake_file(
            lake,
            "t/2",
            "Op string, id bigint, code string",
            [("U", 2**40, "x")],
            ago(hours=1),
        )
        for part in "12":
            write_lake_file(lake, f"images/{part}", "id int", [(1,)])

        expected = [(1, "7", None), (1, "7", None), (2**40, "x", "U")]
        assert_rows(lake.read("t"), expected)
        write_corrupt_file(lake, "t/damaged")
        with pytest.raises(UnreadableFilesError, match="t/damaged"):
            lake.read("t")
        for expected_file_counts in ({"t": 1}, {}):
            assert (
                compact_lake(lake, deny_list=["images"]).or_raise()
                == expected_file_counts
            )
        compacted_file, corrupt_file = lake.folder("t").file_names()
        assert corrupt_file == "damaged.parquet"
        assert_rows(
            lake.spark.read.parquet(f"{lake.root}/t/{compacted_file}"), expected
        )
        assert lake.folder("images").file_names() == ["1.parquet", "2.parquet"]

    def test_stream_loads_files_compacted_before_discovery(self, lake, warehouse):
        for number in (1, 2):
            write_lake_file(lake, f"t/{number}", "id int", [(number,)])
        compact_lake(lake).or_raise()
        watch_lake(lake, warehouse, f"{warehouse.root}/checkpoint")
        assert_rows(warehouse.scan("T", ["id"]), [("1",), ("2",)])

    def test_rerun_completes_interrupted_swap(self, lake):
        for number in range(3):
            write_lake_file(lake, f"t/old{number}", "id int", [(number,)])
        with stopped_at(
            FileSystem, "move", lambda _, source, _target: "old1" in source
        ):
            compact_lake(lake).or_raise()
        compact_lake(lake).or_raise()
        assert len(lake.folder("t").file_names()) == 1
        assert_rows(lake.folder("t").read(), [(0,), (1,), (2,)])

    def test_stream_does_not_reload_compacted_rows(self, tmp_path, lake, warehouse):
        checkpoint = str(tmp_path / "checkpoint")
        for number in (1, 2):
            write_lake_file(lake, f"t/{number}", "id int", [(number,)])
        watch_lake(lake, warehouse, checkpoint)
        write_lake_file(lake, "t/unloaded", "id int", [(3,)])
        compact_lake(lake, warehouse=warehouse).or_raise()
        watch_lake(lake, warehouse, checkpoint)

        assert lake.folder("t").file_names()[1:] == ["unloaded.parquet"]
        assert_rows(warehouse.scan("T", ["id"]), [("1",), ("2",), ("3",)])

    def test_stream_can_run_during_compaction(self, spark, tmp_path, lake, warehouse):
        for number in (1, 2):
            write_lake_file(lake, f"t/{number}", "id int", [(number,)])
        stream = watch_lake(
            lake, warehouse, f"{tmp_path}/checkpoint", timedelta(seconds=0.1)
        )
        try:
            stream.processAllAvailable()
            write_lake_file(lake, "t/3", "id int", [(3,)])
            compact_lake(lake, warehouse=Warehouse(spark, warehouse.root)).or_raise()
            stream.processAllAvailable()
        finally:
            stream.stop()
        assert_rows(lake.folder("t").read(), [(1,), (2,), (3,)])
        assert_rows(warehouse.scan("T", ["id"]), [("1",), ("2",), ("3",)])


class TestCompactingManyFiles:
    FILES = 1200

    @pytest.fixture
    def exported(self, spark, tmp_path):
        file_ids = range(self.FILES)
        files = [
            (n, f"lake/t/{n}.parquet", 10, NOW, [("id", "bigint")], 1) for n in file_ids
        ]
        rows_df = create_df(
            spark, "lake_rows", [(n, 1, "I", NOW, n, []) for n in file_ids]
        )
        return ExportedLake(
            create_df(spark, "lake_files", files), rows_df.repartition(4), str(tmp_path)
        )

    def test_avoids_per_file_existence_checks(self, exported):
        folder = exported.folder("t")
        existing_names = {"0.parquet", "700.parquet", "999.parquet"}
        local_path(folder.path).mkdir()
        for name in existing_names:
            (local_path(folder.path) / name).touch()
        exists_patch = patch.object(
            FileSystem, "exists", autospec=True, side_effect=FileSystem.exists
        )
        with exists_patch as mock_exists:
            assert compact_lake(exported).or_raise() == {"t": 1}
        assert mock_exists.call_count < 50
        assert {
            path.name for path in local_path(folder.archive).rglob("*.parquet")
        } == existing_names
        assert_rows(folder.read().select("id"), [(n,) for n in range(self.FILES)])
        assert (
            exported.with_storage(exported.listing()).where("stored IS NULL").isEmpty()
        )

    def test_group_is_staged_in_single_file(self, exported):
        files_df = exported.listing().withColumn("group", F.expr("string(file_id % 3)"))
        group_df = exported.reader(files_df, "group").source_rows("0")
        assert_rows(
            group_df.groupBy(F.input_file_name()).count().select("count"),
            [(self.FILES // 3,)],
        )

    def test_batches_run_concurrently_and_complete_on_rerun(self, lake, monkeypatch):
        staging_barrier = Barrier(2, timeout=20)

        def verify_after_barrier(*args):
            staging_barrier.wait()
            verify_count(*args)

        monkeypatch.setattr("lakeferry.settings.FILES_AT_ONCE", 2)
        monkeypatch.setattr("lakeferry.sinks.folder.verify_count", verify_after_barrier)
        for number in range(4):
            write_lake_file(lake, f"t/old{number}", "id int", [(number,)])
        folder = lake.folder("t")
        expected = [(number,) for number in range(4)]
        with stopped_at(
            FileSystem, "move", lambda _, source, _target: "/t/old" in source
        ):
            compact_lake(lake).or_raise()
        assert len(list(local_path(folder.staging).iterdir())) == 2
        assert_rows(folder.read(), expected)

        assert compact_lake(lake).or_raise() == {}
        assert len(folder.file_names()) == 2 and not list(
            local_path(folder.staging).iterdir()
        )
        assert_rows(lake.read("t"), expected)


class TestBackfill:

    def test_does_not_duplicate_rows_after_interrupted_compaction(
        self, lake, warehouse
    ):
        for number in range(2):
            write_lake_file(lake, f"t/old{number}", "id int", [(number,)])
        with stopped_at(
            FileSystem, "move", lambda _, source, _target: "old1" in source
        ):
            compact_lake(lake).or_raise()
        assert backfill_tables(lake, warehouse, NOW).or_raise() == {"T": (0, 2)}

    def test_raises_for_table_without_source_folder(self, lake, warehouse):
        write_lake_file(lake, "users/1", "id int", [])
        with pytest.raises(LookupError, match="ORDERS"):
            backfill_tables(lake, warehouse, NOW, "ORDERS")


class TestRebuilds:
    def test_retype_column_keeps_unconvertible_rows_and_recovers_from_interruption(
        self, spark, warehouse
    ):
        table = warehouse.table("T")
        rows = [("1", "2024-03-16T00:00:00+05:00"), ("2", "junk"), ("3", None)]
        table.append(create_df(spark, "id string, loaded_at string", rows))
        with stopped_at(
            Table, "_commit", lambda target_table, *_: target_table is table
        ):
            rebuild.retype_column(table, "loaded_at", "TIMESTAMP_NTZ")
        assert_rows(table.read(), rows)

        for action in ("rebuilt", "already_right"):
            assert rebuild.retype_column(table, "loaded_at", "TIMESTAMP_NTZ") == action
            assert_rows(table.read(), [("1", NOW), ("2", None), ("3", None)])
        assert_rows(
            table.rejects("loaded_at").read().select("id", "loaded_at"), [("2", "junk")]
        )

    @pytest.mark.usefixtures("zone_with_summer_time")
    def test_retype_tables_rebuilds_only_tables_with_type_mismatch(
        self, spark, warehouse
    ):
        zoned_df = create_df(spark, "loaded_at timestamp", [(NOW.replace(tzinfo=UTC),)])
        warehouse.table("ZONED").append(zoned_df)
        warehouse.table("RIGHT").define([RawColumn("loaded_at", 1, "timestamp_ntz(9)")])
        warehouse.table("WITHOUT").define([RawColumn("LOADED_AT", 1, "STRING")])
        actions = rebuild.retype_tables(warehouse).or_raise()
        assert actions == {
            "RIGHT": "already_right",
            "WITHOUT": "no_column",
            "ZONED": "rebuilt",
        }
        assert [warehouse.table(name).version().number for name in actions] == [1, 1, 2]
        assert_rows(warehouse.table("ZONED").read(), [(NOW,)])

    def test_repeated_deduplication_preserves_duplicate_counts(self, spark, warehouse):
        table = warehouse.table("T")
        rows = [("b", None), ("a", None), (None, None), (None, "")]
        table.append(create_df(spark, "loaded_at string, note string", rows))
        for _ in range(2):
            rebuild.deduplicate_table(table)
            assert_rows(table.read(), [("a", None, 3), (None, "", 1)])

    def test_quarantines_unconvertible_rows_with_original_values(self, spark, tmp_path):
        raw, typed, quarantine = (Table(spark, str(tmp_path / name)) for name in "rtq")
        raw.append(
            create_df(spark, "n string, flag string", [("1", None), ("1,5", "yes")])
        )
        rebuild.build_typed_table(
            raw, StructType.fromDDL("n int, flag boolean"), typed, quarantine
        )
        assert_rows(typed.read(), [(1, None, []), (None, None, ["flag", "n"])])
        assert_rows(quarantine.read(), [("1,5", "yes", ["flag", "n"])])


def test_writes_current_table_per_folder_even_if_all_rows_are_deleted(
    spark, tmp_path, lake
):
    schema = "Op string, updated timestamp_ntz, id int, name string"
    root = f"{tmp_path}/current"
    write_lake_file(
        lake,
        "users/1",
        schema,
        [(None, NOW, 1, "copied"), ("U", ago(days=1), 1, "changed")],
    )
    write_lake_file(
        lake, "gone/1", schema, [("I", ago(days=1), 1, "x"), ("D", NOW, 1, "x")]
    )
    write_current_tables(lake.rows(), root)
    assert_rows(Table(spark, f"{root}/users").read(), [("1", ago(days=1), "changed")])
    assert Table(spark, f"{root}/gone").read().isEmpty()


def test_current_table_requires_all_key_columns(spark, tmp_path, lake):
    schema = "Op string, at timestamp_ntz, code int, id int"
    root = f"{tmp_path}/current"
    write_lake_file(
        lake,
        "t/1",
        schema,
        [("U", NOW, 1, 7), ("I", ago(days=1), 1, 6), ("I", NOW, 2, 7)],
    )
    write_current_tables(lake.rows({"t": ["code"]}, commit_time="at"), root)
    with pytest.raises(TablesFailed):
        write_current_tables(lake.rows({"t": ["code", "absent"]}), root)
    assert_rows(
        Table(spark, f"{root}/t").read(), [("1", NOW, "1", "7"), ("2", NOW, "2", "7")]
    )
