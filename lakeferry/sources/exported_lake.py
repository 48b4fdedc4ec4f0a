"""A lake backed by two tables: a file listing and the rows of all listed files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.cells import (
    SHARED_COLUMNS,
    collect_column_names_by_table,
    own_names,
    cells_to_columns,
    text_columns,
)
from lakeferry.operators.raw import FILE_ID, ROW_NO
from lakeferry.operators.skew import salted_join
from lakeferry.parallel import shared_property
from lakeferry.plans.lake import data_files
from lakeferry.sinks.scratch import StagedPartitions
from lakeferry.sources.lake import Lake, TableReader


class ExportedLake(Lake):
    """A lake built from a `listing` that includes footers, and the lake's `rows`.

    Rewritten directories are stored under `root`.
    """

    def __init__(self, listing: DataFrame, rows: DataFrame, root: str):
        super().__init__(listing.sparkSession, root)
        self._listing = listing
        self._rows = rows

    def listing(self, folder: str | None = None) -> DataFrame:
        if folder is None:
            return self._listing
        return self._listing.where(F.col("file_path").startswith(f"lake/{folder}/"))

    def with_footers(self, entries: DataFrame) -> DataFrame:
        return entries

    def rows(self) -> DataFrame:
        return _with_file_column(self._rows, data_files(self._listing), "folder")

    def reader(self, files: DataFrame, by: str) -> TableReader:
        # Rebalance to avoid writing a file per task and group, as both counts grow with the lake.
        rebalanced_df = _with_file_column(self._rows, files, by).hint("rebalance", by)
        return _RoutedRowsReader(files, StagedPartitions(rebalanced_df, by), by)


def stage_lake_rows(rows: DataFrame, files: DataFrame, by: str) -> StagedPartitions:
    """Stage the lake rows of all tables in one pass, partitioned by column `by` of `files`."""
    return StagedPartitions(_with_file_column(rows, files, by), by)


def _with_file_column(rows: DataFrame, files: DataFrame, by: str) -> DataFrame:
    return salted_join(rows, files.select("file_id", by), ["file_id"], "row_no")


class _RoutedRowsReader(TableReader):
    """Reads each group from its staged partition. All cell values remain strings."""

    def __init__(self, files: DataFrame, partitions: StagedPartitions, by: str):
        self._files = files
        self._routed = partitions
        self._by = by

    def column_names(self, group: str) -> list[str]:
        return [*SHARED_COLUMNS, *self._cell_names.get(group, [])]

    def text_rows(self, group: str, columns: Mapping[str, str]) -> DataFrame:
        return text_columns(self._routed.of(group), columns)

    def source_rows(self, group: str) -> DataFrame:
        names = self._cell_names.get(group, []) + own_names(
            self._footer_names.get(group, [])
        )
        lineage_columns = F.col("file_id").alias(FILE_ID), F.col("row_no").alias(ROW_NO)
        df = self._routed.of(group)
        return cells_to_columns(
            df, SHARED_COLUMNS, list(dict.fromkeys(names)), lineage_columns
        )

    def row_count(self, group: str) -> int:
        return self._row_counts.get(group, 0)

    @shared_property
    def _cell_names(self) -> dict[str, list[str]]:
        return collect_column_names_by_table(self._routed.all(), self._by, "cells.name")

    @shared_property
    def _footer_names(self) -> dict[str, list[str]]:
        return collect_column_names_by_table(self._files, self._by, "footer.name")

    @shared_property
    def _row_counts(self) -> dict[str, int]:
        return dict(self._routed.all().groupBy(self._by).count().collect())
