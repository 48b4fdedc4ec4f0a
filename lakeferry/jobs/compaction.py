"""Compact the small files in lake folders into fewer, larger files without changing the data."""

from collections import defaultdict
from collections.abc import Sequence
from posixpath import basename, dirname
from threading import Semaphore

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.clock import timestamp_ntz_lit, utc_now
from lakeferry.functions.columns import floor_div
from lakeferry.functions.text import TIMESTAMP_FORMAT_OPTIONS
from lakeferry.operators.raw import FILE_ID, ROW_NO
from lakeferry.parallel import Outcomes, for_each_table, parallel_map
from lakeferry.plans.lake import (
    compaction_batches,
    is_readable,
    undersized_files,
    maintenance_files,
)
from lakeferry.plans.loads import unloaded_files
from lakeferry.schemas import SCHEMAS
from lakeferry.settings import MAX_CONCURRENT_BATCHES, FILESIZE_MB
from lakeferry.sinks.files import get_file_system
from lakeferry.sinks.folder import COMPACTION, LakeFolder, published_name
from lakeferry.sinks.scratch import StagedPartitions, temporary_scratch
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.lake import Lake, TableReader
from lakeferry.sources.parquet_lake import ParquetLake


def compact_lake(
    lake: Lake,
    filesize_mb: int = FILESIZE_MB,
    folder: str | None = None,
    deny_list: Sequence[str] = (),
    warehouse: Warehouse | None = None,
    rewrite_all: bool = False,
) -> Outcomes:
    """Compact one or all folders and return the number of files written per folder.

    Only readable files below the target size are rewritten, and only if that reduces the file count,
    so a rerun is a no-op. `rewrite_all` rewrites every readable file, which also splits large ones.

    Replaced files remain in the lake listing, so loaders neither duplicate nor miss their rows.
    A load that reads a file while it is being replaced fails and is retried. To avoid this race,
    pass `warehouse` to skip files that it hasn't loaded yet.
    """
    if filesize_mb < 1:
        raise ValueError("filesize_mb must be at least 1")
    lake.complete_compactions()
    files = lake.with_storage(maintenance_files(lake.listing(folder), deny_list))
    if warehouse:
        pending_files = unloaded_files(
            files.where(F.isnull("stored")), warehouse.read_history()
        )
        files = files.join(pending_files.select("file_id"), "file_id", "left_anti")

    with temporary_scratch(lake.spark):
        candidates = lake.with_footers(
            files if rewrite_all else undersized_files(files, filesize_mb)
        )
        plan_df = compaction_batches(candidates.where(is_readable()), filesize_mb)
        reduces_file_count = F.col("files_now") > F.col("target.file_count")
        return _rewrite(
            lake,
            StagedPartitions(plan_df.where(reduces_file_count | rewrite_all), "batch"),
        )


def compact_folder(
    spark: SparkSession,
    path: str,
    filesize_mb: int = FILESIZE_MB,
    warehouse: Warehouse | None = None,
) -> None:
    """Compact the lake folder at `path`."""
    path = get_file_system(spark, path).qualified(path)
    lake = ParquetLake(spark, dirname(path))
    compact_lake(lake, filesize_mb, basename(path), warehouse=warehouse).or_raise()


def _rewrite(lake: Lake, plan: StagedPartitions) -> Outcomes:
    """Run the compaction plan. Batches share no files, so they run concurrently even within a folder."""
    targets = plan.all().select(
        "folder", "batch", "target.file_count", "target.rows_per_file"
    )
    batches_by_folder = defaultdict(list)
    for target in sorted(targets.distinct().collect()):
        batches_by_folder[target.folder].append(target)
    reader = lake.reader(plan.all(), "batch")
    semaphore = Semaphore(MAX_CONCURRENT_BATCHES)

    def compact_batches(folder_name: str) -> int:
        folder = lake.folder(folder_name)

        def compact_batch(target: Row) -> int:
            with semaphore:
                return _rewrite_batch(folder, reader, plan.of(target.batch), target)

        folder.finish(COMPACTION)
        return sum(
            parallel_map(
                compact_batch, batches_by_folder[folder_name], MAX_CONCURRENT_BATCHES
            )
        )

    return for_each_table(compact_batches, batches_by_folder)


def _rewrite_batch(
    folder: LakeFolder, reader: TableReader, files: DataFrame, target: Row
) -> int:
    """Compact and swap in one batch. Only its bounded file list is collected or broadcast."""

    def build_file_metadata(label: str) -> DataFrame:
        storage_info = F.col("target").withField("label", F.lit(label))
        storage_info = storage_info.withField(
            "compacted_at", timestamp_ntz_lit(utc_now())
        ).alias("stored")
        record = F.struct(
            *StructType.fromDDL(SCHEMAS["lake_files"]).names, storage_info
        )
        return files.select(F.to_json(record, TIMESTAMP_FORMAT_OPTIONS))

    entries = files.select("file_name", "stored").collect()
    folder.swap_in(
        _repartition_by_target_file(reader.source_rows(target.batch), files, target),
        COMPACTION,
        replacing=[name for entry in entries for name in _stored_names(*entry)],
        expected_rows=reader.row_count(target.batch),
        describe=build_file_metadata,
    )
    return target.file_count


def _repartition_by_target_file(
    df: DataFrame, files: DataFrame, target: Row
) -> DataFrame:
    """Create one partition per output file, with rows sorted by their planned position."""
    row_offsets = files.select(F.col("file_id").alias(FILE_ID), "target.first_row")
    position = F.col("first_row") + F.col(ROW_NO) - 1
    return (
        df.select(F.struct("*").alias("row"), FILE_ID, ROW_NO)
        .join(F.broadcast(row_offsets), FILE_ID)
        .repartitionById(
            target.file_count, floor_div(position, target.rows_per_file).cast("int")
        )
        .sortWithinPartitions(position)
        .select("row.*")
        .drop(FILE_ID, ROW_NO)
    )


def _stored_names(file_name: str, storage_info: Row | None) -> list[str]:
    """Return the files to replace for an entry. In a compacted batch, only the first entry lists them."""
    if storage_info is None:
        return [file_name]
    file_count = storage_info.file_count if storage_info["index"] == 0 else 0
    return [published_name(storage_info.label, index) for index in range(file_count)]
