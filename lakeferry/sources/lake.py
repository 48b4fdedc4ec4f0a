"""Data lake interface for the load and maintenance jobs. A lake has one folder per source table.

`ParquetLake` reads the lake from a file system. `ExportedLake` reads the same lake from two tables,
its file listing and its rows. Listed paths start with `lake/`, a placeholder for the lake root.

Jobs always see the original landed files. Compaction records which files it replaced and where
their rows were written, so it is transparent to loads, audits and latest-schema selection.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.text import TIMESTAMP_FORMAT_OPTIONS
from lakeferry.operators.grouped import latest_per_key
from lakeferry.operators.raw import FILE_ID, ROW_NO
from lakeferry.plans.lake import data_files
from lakeferry.schemas import SCHEMAS
from lakeferry.sinks.files import get_file_system, unglobbed
from lakeferry.sinks.folder import COMPACTION, MAINTENANCE_DIR, LakeFolder

# Location of a landed file after compaction. It is input number `index` of the `landed_files` that
# were concatenated into `file_count` files named after `label`. Its rows start at offset `first_row`.
STORED_FILE_SCHEMA = """struct<index: int, first_row: bigint, rows_per_file: bigint, file_count: bigint,
    landed_files: bigint, landed_bytes: bigint, label: string, compacted_at: timestamp_ntz>"""
FILE_KEY_COLUMNS = ["file_id", "modified_at"]


class UnreadableFilesError(RuntimeError):
    """Raised when some files can't be read, which would make the result incomplete."""


class TableReader(ABC):
    """Reads selected data files by group, so a job scans only the rows of its own group."""

    @abstractmethod
    def column_names(self, group: str) -> list[str]:
        """Return the columns that a raw table needs to hold the group's rows."""

    @abstractmethod
    def text_rows(self, group: str, columns: Mapping[str, str]) -> DataFrame:
        """Return the group's rows in `TextSource` format."""

    @abstractmethod
    def source_rows(self, group: str) -> DataFrame:
        """Return the group's rows with the union of its files' columns, then the lineage columns."""

    @abstractmethod
    def row_count(self, group: str) -> int:
        """Return the number of rows in the group."""


class Lake(ABC):
    """Provides a lake's file listing, Parquet footers, rows and writable folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = get_file_system(spark, root)
        self.root = self._files.qualified(root)

    @abstractmethod
    def listing(self, folder: str | None = None) -> DataFrame:
        """List `file_id`, `file_path`, `size_bytes` and `modified_at` for the lake or one folder."""

    @abstractmethod
    def with_footers(self, entries: DataFrame) -> DataFrame:
        """Add `footer` and `footer_rows` to listing entries. Both are null for unreadable files.

        This opens each file, so filter the listing first.
        """

    @abstractmethod
    def rows(self) -> DataFrame:
        """Read all data files as lake rows (see `operators.cells`), with a `folder` column."""

    @abstractmethod
    def reader(self, files: DataFrame, by: str) -> TableReader:
        """Return a reader for `files`, grouped by the column `by`. `files` must include footers."""

    def read(self, folder: str) -> DataFrame:
        """Read a folder with a unified schema, even if its files have conflicting column types."""
        files = self.with_footers(data_files(self.listing(folder)))
        return self.reader(files, "folder").source_rows(folder).drop(FILE_ID, ROW_NO)

    def with_storage(self, entries: DataFrame) -> DataFrame:
        """Add `stored` to listing entries: the location of their compacted rows, or null."""
        if (compacted := self._last_compacted()) is None:
            return entries.withColumn("stored", F.lit(None).cast(STORED_FILE_SCHEMA))
        return entries.join(
            compacted.select(*FILE_KEY_COLUMNS, "stored"), FILE_KEY_COLUMNS, "left"
        )

    def folder(self, name: str) -> LakeFolder:
        """Return the folder of a source table. It may not exist yet."""
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"{name!r} is no folder of the lake")
        return LakeFolder(self.spark, f"{self.root}/{name}")

    def written_folders(self) -> dict[str, LakeFolder]:
        """Return the folders that this library's jobs have written to."""
        return {
            name: self.folder(name)
            for name in self._files.names(f"{self.root}/{MAINTENANCE_DIR}")
        }

    def complete_compactions(self) -> None:
        """Complete the pending file swaps of interrupted compactions, so every row is readable."""
        for folder in self.written_folders().values():
            folder.complete_swaps(COMPACTION)

    def _compacted(self) -> DataFrame | None:
        """Read the compaction history: entry, footer and `stored` location per file and compaction."""
        manifest_paths = [folder.contents for folder in self.written_folders().values()]
        if paths := [
            unglobbed(path) for path in manifest_paths if self._files.exists(path)
        ]:
            reader = self.spark.read.options(
                **TIMESTAMP_FORMAT_OPTIONS, mode="FAILFAST"
            )
            return reader.json(
                paths, f"{SCHEMAS['lake_files']}, stored {STORED_FILE_SCHEMA}"
            )
        return None

    def _last_compacted(self) -> DataFrame | None:
        if (compacted := self._compacted()) is None:
            return None
        return latest_per_key(compacted, FILE_KEY_COLUMNS, ["stored.compacted_at"])
