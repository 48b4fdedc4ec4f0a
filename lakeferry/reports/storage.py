"""Reports on obsolete data files. The library lists them but never deletes them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.frames import local_frame
from lakeferry.parallel import parallel_map
from lakeferry.sinks.files import unglobbed
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.lake import Lake

_REPLACED_SCHEMA = (
    "store string, table_name string, folder string, replaced_at timestamp_ntz"
)


def replaced_files(
    lake: Lake, warehouse: Warehouse, retention: timedelta, now: datetime
) -> DataFrame:
    """List the Parquet files replaced at least `retention` ago, with `path` and `size_bytes`.

    Covers lake files archived by a compaction or snapshot, and data files from superseded raw table
    versions. Live, adopted and uncommitted data is never listed. Deleting the listed files does not
    affect tables, load history or later syncs.
    """
    replaced = [
        ("lake", name.upper(), *entry)
        for name, folder in lake.written_folders().items()
        for entry in folder.replaced_folders().items()
    ]
    table_names = warehouse.table_names()
    folders_per_table = parallel_map(
        lambda name: warehouse.table(name).replaced_folders(), table_names
    )
    for name, folders in zip(table_names, folders_per_table):
        replaced += [("warehouse", name, *entry) for entry in folders.items()]

    expired = [entry for entry in replaced if entry[3] <= now - retention]
    reader = lake.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
    files = reader.load([unglobbed(entry[2]) for entry in expired]).select(
        F.regexp_replace("path", "/[^/]*$", "").alias("folder"),
        "path",
        F.col("length").alias("size_bytes"),
    )
    return (
        local_frame(lake.spark, expired, _REPLACED_SCHEMA)
        .join(files, "folder")
        .drop("folder")
    )
