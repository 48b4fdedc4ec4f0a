"""Tests that interrupted, retried and concurrent writes store each row exactly once."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeferry.parallel import TablesFailed, for_each_table
from lakeferry.sinks.files import FileSystem, get_file_system
from lakeferry.sinks.partitioned import PartitionedOutput
from lakeferry.sinks.scratch import (
    StagedPartitions,
    materialize,
    scratch_folder,
    split_by,
    temporary_scratch,
)
from lakeferry.sinks.table import (
    Batch,
    ConcurrentWriteError,
    MergedTable,
    Table,
    VerificationError,
    bucket_partitioning,
)
from tests.lake_files import write_lake_file
from tests.support import (
    assert_rows,
    create_df,
    local_path,
    measured,
    stopped_at,
    write_parquet,
)


def create_numbers_df(spark, *values):
    return create_df(spark, "n int", [(value,) for value in values])


def collect_sorted_values(df) -> list[int]:
    return sorted(row.n for row in df.collect())


class TestTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = Table(spark, str(tmp_path / "odd [name]"))
        table.append(create_numbers_df(spark, 1, 2))
        return table

    def test_batch_append_is_idempotent_across_restarts(self, spark, table):
        table.append(create_numbers_df(spark, 3), Batch("writer", 0))
        reopened = Table(spark, table.path)
        reopened.append(create_numbers_df(spark, 3), Batch("writer", 0))
        reopened.append(create_numbers_df(spark, 4), Batch("other", 0))
        assert collect_sorted_values(table.read()) == [1, 2, 3, 4]
        assert collect_sorted_values(table.read_batch(Batch("writer", 0))) == [3]

    def test_interrupted_write_leaves_table_unchanged(self, spark, table):
        with stopped_at(FileSystem, "create_text"):
            table.replace(create_numbers_df(spark, 9))
        with stopped_at(FileSystem, "move"):
            table.append(create_numbers_df(spark, 9))
        assert collect_sorted_values(Table(spark, table.path).read()) == [1, 2]

    def test_replace_rejects_row_count_mismatch(self, spark, table):
        with pytest.raises(VerificationError):
            table.replace(create_numbers_df(spark, 9), expected_rows=2)
        assert collect_sorted_values(table.read()) == [1, 2]

    def test_replace_from_same_table_keeps_previous_snapshot_readable(self, table):
        snapshot_df = table.read()
        table.replace(snapshot_df.select((F.col("n") * 10).alias("n")))
        assert (
            collect_sorted_values(snapshot_df),
            collect_sorted_values(table.read()),
        ) == ([1, 2], [10, 20])

    def test_replace_does_not_overwrite_concurrent_append(
        self, spark, table, monkeypatch
    ):
        def append_concurrently(*_):
            Table(spark, table.path).append(create_numbers_df(spark, 3))

        monkeypatch.setattr("lakeferry.sinks.table.verify_count", append_concurrently)
        with pytest.raises(ConcurrentWriteError):
            table.replace(create_numbers_df(spark, 9), expected_rows=1)
        assert collect_sorted_values(table.read()) == [1, 2, 3]

    @pytest.mark.parametrize(
        ("rival", "rows"), [("writer", [1, 2, 3]), ("other", [1, 2, 3, 3])]
    )
    def test_concurrent_appends_commit_each_batch_once(
        self, spark, table, monkeypatch, rival, rows
    ):
        original_commit = table._commit

        def commit_after_concurrent_append(base, **changes):
            Table(spark, table.path).append(
                create_numbers_df(spark, 3), Batch(rival, 0)
            )
            return original_commit(base, **changes)

        monkeypatch.setattr(table, "_commit", commit_after_concurrent_append)
        table.append(create_numbers_df(spark, 3), Batch("writer", 0))
        assert collect_sorted_values(table.read()) == rows

    def test_truncated_table_accepts_new_rows(self, spark, table):
        table.truncate()
        table.truncate()
        assert (table.read().columns, table.read().count()) == (["n"], 0)
        table.append(create_numbers_df(spark, 5))
        assert collect_sorted_values(table.read()) == [5]

    def test_append_rejects_column_type_mismatch(self, spark, table):
        with pytest.raises(TypeError, match="stores n with another type"):
            table.append(create_df(spark, "n string", [("1",)]))

    def test_truncate_does_not_modify_adopted_files(self, spark, tmp_path):
        source_path = tmp_path / "given.parquet"
        write_parquet(source_path, "n int", [(7,)])
        original_bytes = source_path.read_bytes()
        table = Table(spark, str(tmp_path / "table"))
        table.adopt(str(source_path))
        assert collect_sorted_values(table.read()) == [7]
        table.truncate()
        assert source_path.read_bytes() == original_bytes

    def test_read_raises_for_missing_table(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            Table(spark, str(tmp_path / "missing")).read()


def test_merged_table_preserves_totals_and_limits_part_count(
    spark, tmp_path, monkeypatch
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    monkeypatch.setattr("lakeferry.sinks.table.MAX_PARTS", 2)
    table = MergedTable(spark, str(tmp_path), sum_by_key)
    for batch_id in (0, 1, 2, 2, 3, 4):
        batch_df = create_df(
            spark, "key int, n bigint", [(None, 1), (batch_id % 2, 10)]
        )
        table.merge(batch_df, Batch("writer", batch_id))
        assert len(table.version().parts) <= 2
    assert_rows(table.read(), [(None, 5), (0, 30), (1, 20)])
    assert_rows(
        table.lookup(create_df(spark, "key int", [(1,), (1,), (7,)])), [(1, 20)]
    )


def test_lookup_prunes_partitions_after_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lakeferry.sinks.table.MAX_PARTS", 1)
    table = MergedTable(
        spark, str(tmp_path), lambda df: df.distinct(), bucket_partitioning("n", 8)
    )
    for start in (0, 100):
        table.merge(create_numbers_df(spark, *range(start, start + 100)))
    result_df = table.lookup(create_numbers_df(spark, 7))
    assert collect_sorted_values(result_df) == [7] and len(result_df.inputFiles()) == 1
    assert collect_sorted_values(Table(spark, table.path).read()) == list(range(200))


class TestLakeFolder:
    @pytest.fixture
    def folder(self, lake):
        for number in (1, 2):
            write_lake_file(lake, f"t/old{number}", "n int", [(number,)])
        return lake.folder("t")

    @pytest.mark.parametrize(
        ("last_move", "visible"),
        [
            ("_swap.json", [1, 2]),
            ("00001.parquet", [3, 4]),
            ("old2.parquet", [3, 4]),
            ("_staging", [3, 4]),
        ],
    )
    def test_interrupted_swap_is_atomic(self, spark, folder, last_move, visible):
        with stopped_at(
            FileSystem, "move", lambda _, _source, target: target.endswith(last_move)
        ):
            folder.replace(
                create_numbers_df(spark, 3, 4).repartitionByRange(2, "n"), "job"
            )
        assert collect_sorted_values(folder.read()) == visible

        folder.finish("job")
        assert collect_sorted_values(spark.read.parquet(folder.path)) == visible
        assert not list(local_path(folder.staging).iterdir())

    def test_batch_publish_is_idempotent(self, spark, folder):
        for _ in range(2):
            folder.publish(create_numbers_df(spark, 3), "job", Batch("writer", 0))
        assert collect_sorted_values(folder.read()) == [1, 2, 3]

    def test_archives_replaced_files(self, spark, folder):
        folder.replace(create_numbers_df(spark, 3), "job")
        archived_names = sorted(
            path.name for path in local_path(folder.archive).rglob("*.parquet")
        )
        assert archived_names == ["old1.parquet", "old2.parquet"]

    @pytest.mark.parametrize("name", ["", "..", "a/b"])
    def test_folder_name_validation_prevents_path_traversal(self, lake, name):
        with pytest.raises(ValueError, match="no folder of the lake"):
            lake.folder(name)


class TestPartitionedOutput:
    SCHEMA = "id int, day string"

    @pytest.fixture
    def output(self, spark, tmp_path):
        return PartitionedOutput(spark, str(tmp_path / "output"), ["day"], ["id"])

    def test_appends_only_new_keys(self, spark, output):
        assert output.read(self.SCHEMA).isEmpty()
        output.append_new(create_df(spark, self.SCHEMA, [(1, "01"), (2, "02")]))
        output.append_new(
            create_df(spark, self.SCHEMA, [(2, "02"), (3, "02"), (4, "03")])
        )
        assert_rows(
            output.read(self.SCHEMA), [(1, "01"), (2, "02"), (3, "02"), (4, "03")]
        )

    def test_splits_skewed_partition_evenly_without_sampling_scan(self, spark, output):
        rows = [(n, f"{n:02}" if n < 16 else "07") for n in range(2000)]
        df = materialize(
            create_df(spark, self.SCHEMA, rows * 2).withColumn("body", F.lit("text"))
        )
        with measured(spark) as metrics:
            output.append_new(df)
        assert metrics.rows_read == 2 * 4000 and metrics.rows_shuffled < 4000 + 2000
        assert_rows(output.read(self.SCHEMA), rows)

        paths = Path(output.path).glob("day=07/*.parquet")
        ids_per_file = [pq.ParquetFile(path).read()["id"].to_pylist() for path in paths]
        assert len(ids_per_file) == 4 and all(
            400 < len(ids) < 600 and ids == sorted(ids) for ids in ids_per_file
        )

    def test_preserves_null_keys_and_partition_values(self, spark, output):
        rows = [(None, "01"), *((n, None) for n in range(10, 40))]
        rows += [(n, f"{n:02}") for n in range(2, 10)]
        output.append_new(create_df(spark, self.SCHEMA, rows * 2))
        # A null key never matches an existing key.
        output.append_new(create_df(spark, self.SCHEMA, [(None, "01"), (2, "02")]))
        output.append_new(create_df(spark, self.SCHEMA, [(None, "03")]))
        assert_rows(output.read(self.SCHEMA), [*rows, (None, "01"), (None, "03")])

    def test_does_not_commit_task_output_from_killed_write(self, spark, output):
        stale_task_dir = (
            Path(output.path) / "_temporary/0/task_202403160000_0001_m_000000"
        )
        write_parquet(stale_task_dir / "day=01/part-00000.parquet", "id int", [(1,)])
        output.append_new(create_df(spark, self.SCHEMA, [(1, "01")]))
        assert_rows(output.read(self.SCHEMA), [(1, "01")])


class TestScratch:
    def test_scratch_folder_is_under_shared_checkpoint_dir(self, spark):
        assert scratch_folder(spark, "step").startswith(
            spark.conf.get("spark.checkpoint.dir")
        )

    def test_temporary_scratch_deletes_only_its_own_files(self, spark):
        existing_df = materialize(create_numbers_df(spark, 1))
        with temporary_scratch(spark):
            dfs_by_table = for_each_table(
                lambda _: materialize(create_numbers_df(spark, 2)), ["a"]
            ).or_raise()
            files = [local_path(path) for path in dfs_by_table["a"].inputFiles()]
            assert files and all(path.exists() for path in files)
        assert not any(path.exists() for path in files)
        assert collect_sorted_values(existing_df) == [1]

    def test_staged_partitions_support_arbitrary_names(self, spark):
        names = ["a", "A", "", "007", "a/b=c", "größe", "x" * 300]
        partitions = StagedPartitions(
            create_df(spark, "n int, name string", enumerate(names)), "name"
        )
        assert [collect_sorted_values(partitions.of(name)) for name in names] == [
            [n] for n in range(len(names))
        ]

    def test_split_by_scans_once_without_sorting_and_cleans_up(self, spark):
        names = ["a", "A", "", "a/b=c"]
        df = materialize(
            create_df(spark, "n int, name string", enumerate([*names, None, "other"]))
        )
        original_conf = spark.conf.getAll
        requested_names = [*names, "absent"]
        with measured(spark) as metrics, split_by(
            df, "name", requested_names, open_files=8
        ) as parts:
            assert [collect_sorted_values(part_df) for part_df in parts.values()] == [
                [0],
                [1],
                [2],
                [3],
                [],
            ]
            files = [local_path(path) for path in parts["a"].inputFiles()]
            assert spark.conf.getAll == original_conf
        assert (metrics.rows_read, metrics.peak_memory) == (6 + 4, 0)
        assert files and not any(path.exists() for path in files)


def test_folder_listing_supports_special_characters_and_skips_hidden_files(
    spark, tmp_path
):
    for name in ("a,b", "c d", "{e}", "_hidden", ".hidden"):
        (tmp_path / name).touch()
    assert get_file_system(spark, str(tmp_path)).names(str(tmp_path)) == [
        "a,b",
        "c d",
        "{e}",
    ]


@pytest.mark.parametrize(
    "folder", ["plain", "a b,c", "{a,b}[0]*", "a\\b", "10:30", "a?b#c:d"]
)
def test_file_lookup_matches_names_literally(spark, tmp_path, folder):
    present = [
        "a",
        "a,b",
        "c d",
        "{e}",
        "f[0]",
        "g\\h",
        "10:30",
        "_i",
        "größe",
        "j%20+(k)$^|#",
    ]
    absent = ["b", "*", "?", "e", "f0", "11:30", "(", "a.parquet"]
    path = tmp_path / folder
    fs = get_file_system(spark, str(tmp_path))
    assert fs.existing(f"file:{path}", present) == []
    path.mkdir()
    for name in [*present, "other"]:
        (path / name).touch()
    for names, expected in (
        (absent + present, present),
        (["a"], ["a"]),
        (["b"], []),
        ([], []),
    ):
        assert fs.existing(f"file:{path}", names) == expected


@pytest.mark.usefixtures("spark")
def test_for_each_table_isolates_failures():
    outcomes = for_each_table(int, ["1", "two", "3"])
    assert (outcomes.succeeded, list(outcomes.failed)) == ({"1": 1, "3": 3}, ["two"])
    assert outcomes.status_code == 500
    with pytest.raises(TablesFailed, match="two"):
        outcomes.or_raise()
