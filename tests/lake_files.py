"""Helpers for writing lake files and inspecting the raw tables loaded from them."""

from datetime import datetime

from pyspark.sql import DataFrame

from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.lake import Lake
from tests.support import NOW, Rows, local_path, set_modified, write_parquet

# Synthetic Parquet files: one with no footer, and one with an invalid eight-byte footer.
TRUNCATED_PARQUET = b"PAR1 cut off"
CORRUPT_PARQUET = b"PAR1" + b"\xff" * 8 + (8).to_bytes(4, "little") + b"PAR1"


def write_lake_file(
    lake: Lake, name: str, schema: str, rows: Rows, modified_at: datetime = NOW
) -> None:
    """Write a Parquet file atomically to mimic an object store."""
    path = local_path(lake.root) / f"{name}.parquet"
    staging_path = path.with_name("_draft")
    write_parquet(staging_path, schema, rows, modified_at)
    staging_path.rename(path)


def write_corrupt_file(
    lake: Lake, name: str, content: bytes = TRUNCATED_PARQUET
) -> None:
    path = local_path(lake.root) / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    set_modified(path, NOW)


def get_column_names(warehouse: Warehouse, table: str) -> list[str]:
    return [column.name for column in warehouse.table(table).columns()]


def read_table_rows(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.table(table).read().drop("loaded_at")
