"""Table discovery, file selection and compaction planning, based only on the lake listing."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry import settings
from lakeferry.functions import names
from lakeferry.functions.clock import timestamp_ntz_lit
from lakeferry.functions.columns import floor_div, zero_if_null, sum_if
from lakeferry.operators.grouped import latest_per_key
from lakeferry.operators.ordered import with_row_number
from lakeferry.operators.raw import OP
from lakeferry.settings import HISTORIC_AFTER, MEGABYTE

FILE_ORDER = ("modified_at", "file_path")


def is_readable() -> Column:
    """Return whether a file's footer could be read."""
    return F.isnotnull("footer")


def has_op() -> Column:
    """Return whether a file has an op column (case-insensitive). Snapshot files don't."""
    return F.exists("footer.name", lambda name: F.lower(name) == OP.lower())


def is_historic(now: datetime, max_age: timedelta = HISTORIC_AFTER) -> Column:
    """Return whether a file is too old for a refresh and is only read by the initial load."""
    return F.col("modified_at") < timestamp_ntz_lit(now - max_age)


def data_files(listing: DataFrame) -> DataFrame:
    """Filter to lake/FOLDER/NAME.parquet objects and add `folder`, `file_name` and `table_name`."""
    is_data_file = F.rlike("file_path", F.lit(r"\Alake/[^/]+/[^/]+\.parquet\z"))
    folder = _path_part(2)
    return listing.where(is_data_file).withColumns(
        {
            "folder": folder,
            "file_name": _path_part(3),
            "table_name": names.table_name(folder),
        }
    )


def sync_files(listing: DataFrame, deny_list: Sequence[str]) -> DataFrame:
    """Return the data files to sync to the warehouse."""
    return data_files(listing).where(
        names.is_allowed(F.col("folder"), deny_list, ignore_case=True)
    )


def maintenance_files(listing: DataFrame, deny_list: Sequence[str]) -> DataFrame:
    """Return the data files eligible for compaction and backfill."""
    return data_files(listing).where(names.is_allowed(F.col("folder"), deny_list))


def assign_scan_groups(files: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the files with a `group` small enough for one scan, and the groups of each table."""
    file_counts = files.groupBy("table_name").count().collect()
    group_counts = {
        table: math.ceil(n / settings.FILES_AT_ONCE) for table, n in file_counts
    }
    cases = [
        F.when(F.col("table_name") == table, n)
        for table, n in group_counts.items()
        if n > 1
    ]
    group_index = F.pmod(F.xxhash64("file_id"), F.coalesce(*cases, F.lit(1)))
    grouped = files.withColumn("group", F.concat_ws("/", "table_name", group_index))
    groups = grouped.groupBy("table_name").agg(F.sort_array(F.collect_set("group")))
    return grouped, dict(groups.collect())


def latest_files(files: DataFrame, by: str) -> DataFrame:
    """Return the latest data file per folder or table. Its footer defines the current schema."""
    return latest_per_key(files, [by], FILE_ORDER)


def discover_tables(listing: DataFrame) -> DataFrame:
    """Return one row per non-empty folder, with its size and downstream names."""
    return (
        listing.where(F.col("file_path").rlike("^lake/[^/]+/"))
        .groupBy(_path_part(2).alias("folder"))
        .agg(
            F.count("*").alias("object_count"), F.sum("size_bytes").alias("total_bytes")
        )
        .withColumns(
            {
                "table_name": names.table_name("folder"),
                "loader_name": names.loader_name(names.table_name("folder")),
                "manifest_name": names.manifest_name("folder"),
                "plain_name": names.sanitize_name("folder"),
            }
        )
    )


def file_inventory(listing: DataFrame, now: datetime) -> DataFrame:
    """List every data file with its `recency` rank in the folder, `is_historic` and `file_kind`."""
    kind = (
        F.when(~is_readable(), "unreadable")
        .when(has_op(), "changes")
        .otherwise("snapshot")
    )
    files = data_files(listing).withColumn("file_kind", kind)
    return with_row_number(
        files, ["folder"], FILE_ORDER, "recency", descending=True
    ).select(
        "file_id",
        "folder",
        "file_name",
        "size_bytes",
        "modified_at",
        "recency",
        is_historic(now).alias("is_historic"),
        "file_kind",
    )


def select_tables(
    listing: DataFrame,
    patterns: Sequence[str],
    sync_deny_list: Sequence[str] = (),
    maintenance_deny_list: Sequence[str] = (),
) -> DataFrame:
    """For each folder and include pattern, flag whether it matches and passes each deny list."""
    folder = F.col("folder")
    selected = names.matches("folder", "pattern")
    return (
        data_files(listing)
        .select(folder)
        .distinct()
        .withColumn("pattern", F.explode(F.lit(list(patterns))))
        .withColumns(
            {
                "selected": selected,
                "in_sync": selected
                & names.is_allowed(folder, sync_deny_list, ignore_case=True),
                "in_upkeep": selected & names.is_allowed(folder, maintenance_deny_list),
            }
        )
    )


def compaction_plan(files: DataFrame, filesizes_mb: Sequence[int]) -> DataFrame:
    """Return the current, target and saved file counts for each folder and target size."""
    target_bytes = F.col("filesize_mb").cast("bigint") * MEGABYTE
    return (
        files.withColumn("filesize_mb", F.explode(F.lit(list(filesizes_mb))))
        .groupBy("folder", "filesize_mb")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(F.col("size_bytes") < target_bytes).alias("small_files"),
        )
        .withColumn(
            "target_files", _target_file_count(F.col("total_bytes"), target_bytes)
        )
        .withColumn("files_saved", F.col("file_count") - F.col("target_files"))
    )


def compaction_targets(files: DataFrame, filesize_mb: int) -> DataFrame:
    """Summarize each folder's compaction input and its output file count, `target_files`."""
    return (
        files.groupBy("folder")
        .agg(
            F.count_if(is_readable()).alias("files_before"),
            sum_if(is_readable(), "size_bytes").alias("bytes_before"),
            F.count_if(~is_readable()).alias("unreadable_files"),
        )
        .withColumn(
            "target_files",
            _target_file_count(F.col("bytes_before"), filesize_mb * MEGABYTE),
        )
    )


def undersized_files(files: DataFrame, filesize_mb: int) -> DataFrame:
    """Return the files whose rows are in a file below the target size, with `stored` locations.

    A compacted file is measured by its input bytes; otherwise it would appear undersized again.
    """
    stored = F.col("stored")
    effective_size = F.coalesce(stored.landed_bytes / stored.file_count, "size_bytes")
    below_file_limit = zero_if_null(stored.landed_files) < settings.FILES_AT_ONCE
    return files.where((effective_size < filesize_mb * MEGABYTE) & below_file_limit)


def compaction_batches(files: DataFrame, filesize_mb: int) -> DataFrame:
    """Split each folder's files into bounded batches, without separating files `stored` together.

    Adds `batch`, `files_now` (the batch's current file count) and `target` (the file's position
    in the output files, which hold the batch's rows concatenated in file order).
    """
    stored = F.col("stored")
    num_rows = zero_if_null("footer_rows")
    order_by = [stored.isNull(), stored.label, stored["index"], *FILE_ORDER]
    group_start = F.col("place") - 1 - zero_if_null(stored["index"])
    batch = F.concat_ws("/", "folder", floor_div(group_start, settings.FILES_AT_ONCE))

    running_window = Window.partitionBy("batch").orderBy("place")
    batch_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    landed_bytes = F.sum("size_bytes").over(batch_window)
    file_count = _target_file_count(landed_bytes, filesize_mb * MEGABYTE)
    target = F.struct(
        (F.row_number().over(running_window) - 1).alias("index"),
        (F.sum(num_rows).over(running_window) - num_rows).alias("first_row"),
        F.greatest(
            F.ceil(F.sum(num_rows).over(batch_window) / file_count), F.lit(1)
        ).alias("rows_per_file"),
        file_count.alias("file_count"),
        F.count("*").over(batch_window).alias("landed_files"),
        landed_bytes.alias("landed_bytes"),
    )
    stored_file_count = F.when(stored.isNull(), 1).when(
        stored["index"] == 0, stored.file_count
    )
    return (
        with_row_number(files, ["folder"], order_by, "place")
        .withColumn("batch", batch)
        .withColumns(
            {"target": target, "files_now": F.sum(stored_file_count).over(batch_window)}
        )
    )


def _target_file_count(total_bytes: Column, target_bytes: Column | int) -> Column:
    """Return the number of target-sized files, rounded down, with a minimum of one."""
    return F.greatest(floor_div(total_bytes, target_bytes), F.lit(1))


def _path_part(position: int) -> Column:
    return F.split_part("file_path", F.lit("/"), F.lit(position))
