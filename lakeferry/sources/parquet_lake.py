"""A lake on a file system or object store: one folder of Parquet files per source table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakeferry import settings
from lakeferry.functions.clock import to_utc_ntz
from lakeferry.functions.columns import ColumnOrName, column, floor_div
from lakeferry.functions.text import as_text
from lakeferry.operators.cells import to_cells, collect_column_names_by_table, own_names
from lakeferry.operators.frames import (
    local_frame,
    source_names,
    with_source_names,
    union_all,
    read_and_union_tables,
    union_with_type_widening,
)
from lakeferry.operators.raw import FILE_ID, ROW_NO, find_op_column
from lakeferry.parallel import shared_property
from lakeferry.plans.lake import data_files, is_readable
from lakeferry.schemas import SCHEMAS
from lakeferry.session import shuffle_task_count
from lakeferry.sinks.files import unglobbed
from lakeferry.sinks.folder import published_name
from lakeferry.sinks.scratch import materialize
from lakeferry.sources import footers
from lakeferry.sources.lake import (
    FILE_KEY_COLUMNS,
    Lake,
    TableReader,
    UnreadableFilesError,
)
from lakeferry.sources.tables import UNLIMITED_FILE_AGE

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def file_id(file_path: ColumnOrName) -> Column:
    """Hash a path into the file ID used in `ParquetLake` listings."""
    return F.xxhash64(file_path)


class ParquetLake(Lake):
    """The lake under `root`. Files are identified by path, so they must not be overwritten."""

    def listing(self, folder: str | None = None) -> DataFrame:
        path = self.root if folder is None else self.folder(folder).path
        binary_files = self.spark.read.load(
            unglobbed(path), "binaryFile", recursiveFileLookup=True
        )
        return self.as_landed(self._entries(binary_files))

    def arrivals(self, folder: str | None = None) -> DataFrame:
        """Stream listing entries for the Parquet files that arrive in one folder or in all folders."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        if folder is not None:
            reader = reader.option("maxFilesPerTrigger", settings.FILES_AT_ONCE)
        pattern = (
            f"{unglobbed(self.root)}/{unglobbed(folder) if folder else '*'}/*.parquet"
        )
        return self._entries(
            reader.load(pattern, maxFileAge=UNLIMITED_FILE_AGE, ignoreMissingFiles=True)
        )

    def as_landed(self, entries: DataFrame) -> DataFrame:
        """Replace each compacted file's entry with the entries of its original landed files."""
        if (compacted := self._compacted()) is None:
            return entries
        label = F.regexp_replace("file_path", r"^.*/|-[0-9]+\.parquet$", "")
        listed = entries.withColumn("label", label)
        manifest = compacted.select(*entries.columns, "stored.label")
        landed = listed.join(manifest.select("label").distinct(), "label", "left_anti")
        replaced = manifest.join(
            listed.select("label").distinct(), "label", "left_semi"
        )
        # Deduplicate: during a swap, a file exists in both its landed and its compacted form.
        return landed.union(replaced).drop("label").distinct()

    def with_footers(self, entries: DataFrame) -> DataFrame:
        if (compacted := self._last_compacted()) is None:
            return materialize(self._opened(entries))
        saved_footers = compacted.select(*FILE_KEY_COLUMNS, "footer", "footer_rows")
        uncompacted = self._opened(
            entries.join(saved_footers, FILE_KEY_COLUMNS, "left_anti")
        )
        return materialize(
            uncompacted.unionByName(entries.join(saved_footers, FILE_KEY_COLUMNS))
        )

    def rows(
        self,
        keys: Mapping[str, Sequence[str]] | None = None,
        commit_time: str = "updated",
    ) -> DataFrame:
        """Read all data files as lake rows. `keys` maps folders to key columns, by default `id`.

        A row's `id` is its key as a string, or as a JSON array for a composite key. It is
        null if the file is missing a key column.
        """
        files = self.with_footers(data_files(self.listing()))
        reader = self.reader(files, "folder")

        def read_lake_rows(folder: str) -> DataFrame:
            key = (keys or {}).get(folder, ["id"])
            return union_all(
                [_to_lake_rows(df, key, commit_time) for df in reader.layouts(folder)]
            )

        folders = [row.folder for row in files.select("folder").distinct().collect()]
        schema = f"folder string, {SCHEMAS['lake_rows']}"
        return read_and_union_tables(self.spark, read_lake_rows, folders, schema)

    def reader(self, files: DataFrame, by: str) -> "FileReader":
        return FileReader(self, files, by)

    def _opened(self, entries: DataFrame) -> DataFrame:
        path = F.concat(F.lit(self.root), F.substr("file_path", F.lit(len("lake/"))))
        # Entries are small, so without repartitioning Spark would read all footers in a few tasks.
        repartitioned = entries.repartition(self.spark.sparkContext.defaultParallelism)
        return footers.with_footers(repartitioned.withColumn("path", path)).drop("path")

    def _entries(self, binary_files: DataFrame) -> DataFrame:
        """Build listing entries from file metadata. `content` is not selected, so no file is opened."""
        file_path = F.concat(F.lit("lake"), F.substr("path", F.lit(len(self.root) + 1)))
        # The scan is partitioned by file size. Coalesce to avoid one task per file in a large lake.
        return binary_files.coalesce(shuffle_task_count(self.spark)).select(
            file_id(file_path).alias("file_id"),
            file_path.alias("file_path"),
            F.col("length").alias("size_bytes"),
            to_utc_ntz(F.col("modificationTime")).alias("modified_at"),
        )


class FileReader(TableReader):
    """Reads a group directly from its files, with one scan per file schema (layout).

    Separate scans avoid schema merging, which fails when a column's type has changed. Spark needs
    the paths to plan a scan, so reading a group collects its file names to the driver.
    """

    def __init__(self, lake: ParquetLake, files: DataFrame, by: str):
        self._lake = lake
        self._files = files
        self._by = by
        entries = lake.with_storage(files.drop("stored")).select(
            "modified_at",
            "file_id",
            "folder",
            "file_name",
            "footer_rows",
            "stored",
            F.when(is_readable(), F.xxhash64("footer")).alias("layout"),
            F.col(by).alias("group"),
        )
        self._entries = materialize(entries)

    def column_names(self, group: str) -> list[str]:
        return self._names[group]

    def text_rows(self, group: str, columns: Mapping[str, str]) -> DataFrame:
        def project(df: DataFrame) -> DataFrame:
            string_cols = _get_string_columns(df)
            values = [
                (
                    _coalesce_op_columns(string_cols)
                    if name == find_op_column(columns)
                    else string_cols[name]
                )
                for name in columns
            ]
            return df.select(*values, FILE_ID, ROW_NO).toDF(
                *columns.values(), FILE_ID, ROW_NO
            )

        return union_all(list(map(project, self.layouts(group))))

    def source_rows(self, group: str) -> DataFrame:
        return union_with_type_widening(self.layouts(group), carried=[FILE_ID, ROW_NO])

    def row_count(self, group: str) -> int:
        return self._row_counts[group] or 0

    def layouts(self, group: str) -> list[DataFrame]:
        """Return one DataFrame per layout, with lineage columns: compacted first, then oldest first."""
        entries = self._entries.where(F.col("group") == group).collect()
        entries.sort(
            key=lambda entry: (entry.stored is None, entry.modified_at, entry.file_id)
        )
        if unreadable := [
            f"{e.folder}/{e.file_name}" for e in entries if e.layout is None
        ]:
            raise UnreadableFilesError(", ".join(unreadable))
        files_by_layout = defaultdict(list)
        for entry in entries:
            layout_key = entry.stored.label if entry.stored else entry.layout
            files_by_layout[entry.folder, layout_key].append(entry)
        return [
            (self._compacted_scan if files[0].stored else self._landed_scan)(
                folder, files
            )
            for (folder, _), files in files_by_layout.items()
        ]

    def _landed_scan(self, folder: str, files: list[Row]) -> DataFrame:
        df = self._scan(folder, [entry.file_name for entry in files])
        # The file name is percent-encoded. Escape plus signs so they aren't decoded as spaces.
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        lineage = [
            file_id(F.concat(F.lit(f"lake/{folder}/"), file_name)).alias(FILE_ID),
            (F.col("_metadata.row_index") + 1).cast("int").alias(ROW_NO),
        ]
        return with_source_names(df.select("*", *lineage), list(source_names(df)))

    def _compacted_scan(self, folder: str, files: list[Row]) -> DataFrame:
        """Read each requested file's rows, using a range join binned by average rows per landed file."""
        stored = files[0].stored
        rows_per_file = files[0].stored.rows_per_file
        row_ranges = [
            (
                entry.file_id,
                entry.stored.first_row,
                entry.stored.first_row + entry.footer_rows,
            )
            for entry in files
        ]

        def get_overlapping_blocks(start: int, end: int, size: int) -> range:
            return (
                range(start // size, (end - 1) // size + 1) if start < end else range(0)
            )

        file_indexes = {
            index
            for _, *bounds in row_ranges
            for index in get_overlapping_blocks(*bounds, rows_per_file)
        } or {0}
        df = self._scan(
            folder, [published_name(stored.label, index) for index in file_indexes]
        )
        file_index = F.regexp_extract(
            "_metadata.file_name", r"([0-9]+)\.parquet$", 1
        ).cast("bigint")
        position = (file_index * rows_per_file + F.col("_metadata.row_index")).alias(
            "position"
        )

        block_size = rows_per_file * stored.file_count // stored.landed_files + 1
        blocks = [
            (block, *row_range)
            for row_range in row_ranges
            for block in get_overlapping_blocks(*row_range[1:], block_size)
        ]
        schema = f"block bigint, {FILE_ID} bigint, start bigint, end bigint"
        # Small enough to broadcast: at most twice as many rows as files in one compaction batch.
        range_lookup = F.broadcast(local_frame(df.sparkSession, blocks, schema))
        rows = (
            df.select(F.struct("*").alias("row"), position)
            .withColumn("block", floor_div(F.col("position"), block_size))
            .join(range_lookup, "block")
            .where("start <= position AND position < end")
            .select("row.*", FILE_ID, F.expr("int(position - start + 1)").alias(ROW_NO))
        )
        return with_source_names(rows, list(source_names(df)))

    def _scan(self, folder: str, file_names: Sequence[str]) -> DataFrame:
        paths = (unglobbed(f"{self._lake.root}/{folder}/{name}") for name in file_names)
        return self._lake.spark.read.parquet(*paths)

    @shared_property
    def _names(self) -> dict[str, list[str]]:
        return collect_column_names_by_table(self._files, self._by, "footer.name")

    @shared_property
    def _row_counts(self) -> dict[str, int]:
        return dict(self._entries.groupBy("group").sum("footer_rows").collect())


def _get_string_columns(df: DataFrame) -> dict[str, Column]:
    """Map source column names to string expressions. Missing names default to null."""
    string_cols = defaultdict(lambda: F.lit(None).cast("string"))
    for source_name, stored_name in source_names(df.drop(FILE_ID, ROW_NO)).items():
        string_cols[source_name] = as_text(
            column(stored_name), df.schema[stored_name].dataType
        )
    return string_cols


def _coalesce_op_columns(string_cols: dict[str, Column]) -> Column:
    """Coalesce the op columns. A compacted file has one for each spelling in its input files."""
    op_columns = [
        string_cols[name] for name in list(string_cols) if find_op_column([name])
    ]
    return F.coalesce(*op_columns, F.lit(None).cast("string"))


def _to_lake_rows(df: DataFrame, key: Sequence[str], commit_time: str) -> DataFrame:
    """Convert source rows to lake rows. Key columns stay in `cells` unless the key is just `id`."""
    string_cols = _get_string_columns(df)
    shared_cols = [commit_time, "id"] if list(key) == ["id"] else [commit_time]
    cells = to_cells(
        {name: string_cols[name] for name in own_names(string_cols, shared_cols)}
    )
    has_key = string_cols.keys() >= set(key)
    key_cols = [string_cols[name] for name in key]
    return df.select(
        F.col(FILE_ID).alias("file_id"),
        F.col(ROW_NO).alias("row_no"),
        _coalesce_op_columns(string_cols).alias("op"),
        string_cols[commit_time].cast("timestamp_ntz").alias("updated"),
        F.when(
            F.lit(has_key),
            F.to_json(F.array(*key_cols)) if key_cols[1:] else key_cols[0],
        ).alias("id"),
        cells.alias("cells"),
    )
