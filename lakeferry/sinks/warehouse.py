"""The warehouse: append-only raw tables, their loaders and the file load history."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.columns import quoted
from lakeferry.operators.frames import empty_frame, local_frame
from lakeferry.parallel import parallel_map
from lakeferry.schemas import SCHEMAS
from lakeferry.sinks.catalog import ViewCatalog
from lakeferry.sinks.files import get_file_system, encode_path_segment
from lakeferry.sinks.raw_table import RawColumn, RawTable
from lakeferry.sinks.table import Table

log = logging.getLogger(__name__)

RUNNING = "RUNNING"


class Warehouse:
    """Raw tables under `root/tables`, with their load metadata stored alongside."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.loaders = Table(spark, f"{root}/loaders")
        self.history = Table(spark, f"{root}/load_history")
        self.queue = Table(spark, f"{root}/load_queue")
        self.ddl_log = Table(spark, f"{root}/ddl_log")
        self._files = get_file_system(spark, root)
        self._tables: dict[str, RawTable] = {}

    def table(self, name: str) -> RawTable:
        """Return the raw table with this case-sensitive name. It may not exist yet."""
        if name not in self._tables:
            path = f"{self.root}/tables/{encode_path_segment(name)}"
            self._tables[name] = RawTable(
                self.spark, path, partial(self._follow_change, name)
            )
        return self._tables[name]

    def table_names(self) -> list[str]:
        folders = self._files.names(f"{self.root}/tables")
        return sorted(
            name for name in map(unquote, folders) if self.table(name).exists()
        )

    def scan(
        self, name: str, columns: Iterable[str], condition: Column | str = "true"
    ) -> DataFrame:
        """Read a table with column pruning and predicate pushdown to the Parquet reader."""
        return self.table(name).read().where(condition).select(*map(quoted, columns))

    def catalog(self) -> DataFrame:
        """Return one row per table and column, with `ordinal` and the declared `data_type`."""
        rows = [
            (name, *c)
            for name in self.table_names()
            for c in self.table(name).columns()
        ]
        return local_frame(self.spark, rows, SCHEMAS["warehouse_columns"])

    def import_catalog(self, catalog_df: DataFrame) -> None:
        """Create any missing tables from a catalog exported by another warehouse."""
        tables = defaultdict(list)
        for row in sorted(catalog_df.collect(), key=lambda row: row.ordinal):
            tables[row.table_name].append(
                RawColumn(row.column_name, row.ordinal, row.data_type)
            )
        parallel_map(lambda name: self.table(name).define(tables[name]), tables)

    def publish(self, database: str) -> ViewCatalog:
        """Register every table as a view in a Spark catalog `database`, refreshed on each change.

        The database name is persisted, so later jobs in any session keep the views up to date.
        """
        views = self._sql_names(database)
        self.republish()
        return views

    def republish(self) -> None:
        """Refresh all published views, as required after an interrupted job or in a new catalog."""
        for views in self._published():
            parallel_map(
                lambda name: views.point(name, self.table(name)), self.table_names()
            )

    def read_loaders(self) -> DataFrame:
        return self._read_or_empty(self.loaders, SCHEMAS["warehouse_loaders"])

    def read_history(self) -> DataFrame:
        return self._read_or_empty(self.history, SCHEMAS["load_history"])

    def set_loaders(self, names: Sequence[str], run_state: str = RUNNING) -> None:
        """Upsert loaders, matching names case-insensitively."""
        if not names:
            return
        is_replaced = F.upper("loader_name").isin([name.upper() for name in names])
        rows = [(name, run_state) for name in names]
        updates_df = local_frame(self.spark, rows, SCHEMAS["warehouse_loaders"])
        loaders_df = self.read_loaders().where(~is_replaced).union(updates_df)
        self.loaders.replace(loaders_df.hint("rebalance"))

    def _sql_names(self, database: str) -> ViewCatalog:
        return ViewCatalog(
            self.spark, database, self._files.qualified(f"{self.root}/published")
        )

    def _published(self) -> list[ViewCatalog]:
        return list(map(self._sql_names, self._files.names(f"{self.root}/published")))

    def _follow_change(self, name: str) -> None:
        """Refresh a table's views after a commit, logging any failure.

        The write is already committed, so raising would only cause the job to repeat it.
        """
        try:
            for views in self._published():
                views.point(name, self.table(name))
        except Exception:
            log.exception("the SQL name of %s is stale until the next sync", name)

    def _read_or_empty(self, table: Table, schema: str) -> DataFrame:
        return table.read() if table.exists() else empty_frame(self.spark, schema)
