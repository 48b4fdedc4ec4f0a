"""Current-state tables with one row per key, maintained by merging batches in any order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.cells import collect_column_names_by_table, cells_to_columns
from lakeferry.operators.changelog import (
    build_change_log,
    deciding_rows,
    is_live,
    merge_outcomes,
)
from lakeferry.operators.documents import (
    FETCH_ORDER,
    RECORD_KEY,
    documents,
    modified_at,
)
from lakeferry.operators.frames import empty_frame
from lakeferry.operators.grouped import latest_per_key
from lakeferry.parallel import for_each_table
from lakeferry.sinks.files import encode_path_segment
from lakeferry.sinks.scratch import StagedPartitions
from lakeferry.sinks.table import Batch, MergedTable, Table, bucket_partitioning

SNAPSHOT_BATCH = Batch("snapshot", 0)


class Replica(MergedTable):
    """The latest change log row for each key of a source table. `merge` takes a batch of changes.

    Deletes are kept as tombstones so that a late-arriving older change can't restore a deleted row.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, num_buckets: int | None = None
    ):
        """Set `num_buckets` to bucket by key, so that key lookups scan only the matching partitions."""
        partitioning = bucket_partitioning(key, num_buckets) if num_buckets else None
        super().__init__(spark, path, partial(deciding_rows, key=key), partitioning)
        self.key = key

    def seed(self, snapshot: DataFrame, changes: DataFrame) -> None:
        """Load the initial snapshot once. `changes` (batch or streaming) is used only for its schema."""
        change_log = build_change_log(snapshot, empty_frame(self.spark, changes.schema))
        self.append(change_log, SNAPSHOT_BATCH, partitioning=self.partitioning)

    def live_rows(self) -> DataFrame:
        """Return the source table's current rows, excluding tombstones."""
        return self.read().where(is_live())

    def merge_and_account(self, changes: DataFrame, amount_col: str) -> DataFrame:
        """Merge one or more days of changes and return the merge outcomes for each day."""
        previous_state = self.read()
        self.merge(changes)
        return merge_outcomes(previous_state, changes, self.key, amount_col)


class RecordTable(MergedTable):
    """The latest document for each ERP record. Failed calls never overwrite or delete a document."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _get_latest_versions)

    def upsert(self, responses: DataFrame) -> None:
        """Upsert a batch of responses. This operation is idempotent."""
        versions = documents(responses).select(
            *RECORD_KEY,
            *FETCH_ORDER,
            modified_at().alias("modified_at"),
            "body",
            F.col("received_at").alias("first_received_at"),
        )
        self.merge(versions)


def write_current_tables(df: DataFrame, root: str) -> DataFrame:
    """Rebuild the current state of all lake folders in one shuffle and write a table for each.

    Returns the latest non-deleted row per key, with its count of `versions`. A folder with null
    keys fails and leaves its table unchanged; use `ParquetLake.rows` to specify other keys.
    """
    order = (F.isnotnull("op"), "updated", "file_id", "row_no")
    # Filter out deletes only afterwards, so that a table whose rows were all deleted is still emptied.
    latest = StagedPartitions(
        latest_per_key(df, ["folder", "id"], order, versions=F.count("*")), "folder"
    )
    columns_by_folder = collect_column_names_by_table(
        latest.all(), "folder", "cells.name"
    )
    null_key_folders = {
        row.folder
        for row in latest.all().where(F.isnull("id")).select("folder").collect()
    }

    def write_table(folder: str) -> None:
        if folder in null_key_folders:
            raise LookupError(f"{folder} has rows without a key")
        current_df = latest.of(folder).where(is_live())
        table = Table(df.sparkSession, f"{root}/{encode_path_segment(folder)}")
        table.replace(
            cells_to_columns(current_df, ["id", "updated"], columns_by_folder[folder])
        )

    for_each_table(write_table, columns_by_folder).or_raise()
    return latest.all().where(is_live())


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    first_received_at = F.min("first_received_at")
    return latest_per_key(
        versions, RECORD_KEY, FETCH_ORDER, first_received_at=first_received_at
    )
