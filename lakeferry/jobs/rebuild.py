"""Repair jobs for raw tables. Each builds and verifies a new version before replacing the old one."""

import logging

from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from lakeferry.operators.raw import (
    LOADED_AT,
    deduplicate_loaded_rows,
    with_typed_columns,
)
from lakeferry.parallel import Outcomes, for_each_table
from lakeferry.sinks.raw_table import RawTable
from lakeferry.sinks.table import Batch, Table
from lakeferry.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def retype_column(table: RawTable, column_name: str, data_type: str) -> str:
    """Rebuild a table with one column cast to `data_type`.

    Returns `rebuilt`, or `no_column` or `already_right` if the table is unchanged. A value that
    fails the cast becomes null, and its original row is saved in the table's `rejects`.
    """
    base_version = table.version()
    df = table.read_with_lineage(base_version)
    column_def = next(
        (column for column in table.columns() if column.name == column_name), None
    )
    if column_def is None:
        return "no_column"
    # Warehouses include the default precision when reporting a timestamp type.
    if column_def.data_type.upper() in (data_type.upper(), f"{data_type.upper()}(9)"):
        return "already_right"

    old_field = base_version.schema[table.stored_names()[column_name]]
    new_field = column_def._replace(data_type=data_type).stored_as(
        old_field.name, DataType.fromDDL(data_type)
    )
    converted_col = table.convert_or_reject(
        df, column_name, new_field, Batch("retype", base_version.number)
    )
    if reject_count := table.rejects(column_name).read().count():
        log.warning(
            "%s: %d values of %s are among the rejects",
            table.path,
            reject_count,
            column_name,
        )
    new_schema = StructType(
        [new_field if field is old_field else field for field in base_version.schema]
    )
    table.replace(
        df.withColumn(old_field.name, converted_col),
        df.count(),
        new_schema,
        base_version,
    )
    return "rebuilt"


def retype_tables(
    warehouse: Warehouse, column_name: str = LOADED_AT, data_type: str = "TIMESTAMP_NTZ"
) -> Outcomes:
    """Apply `retype_column` to every warehouse table and return the action taken for each."""
    return for_each_table(
        lambda table_name: retype_column(
            warehouse.table(table_name), column_name, data_type
        ),
        warehouse.table_names(),
    )


def deduplicate_table(table: RawTable) -> None:
    """Remove duplicates caused by repeated loads and replays, recording the count in `copies`."""
    base_version = table.version()
    fields = [field for field in base_version.schema if field.name != "copies"]
    schema = StructType([*fields, StructField("copies", LongType())])
    table.replace(
        deduplicate_loaded_rows(table.read_with_lineage(base_version)),
        schema=schema,
        base=base_version,
    )


def compact_table(table: RawTable) -> None:
    """Compact a raw table's many small loads into one to speed up reads."""
    base_version = table.version()
    df = table.read_with_lineage(base_version)
    table.replace(df.hint("rebalance"), df.count(), base_version.schema, base_version)


def build_typed_table(
    raw_table: Table, schema: StructType, typed_table: Table, quarantine: Table
) -> None:
    """Cast string columns to the types in `schema`, listing failed casts in `bad_columns`.

    All rows are written to `typed_table`. Invalid rows also go to `quarantine` with their raw values.
    """
    source_df = raw_table.read()
    converted_df = with_typed_columns(source_df, schema)
    quarantine.replace(converted_df.where(F.size("bad_columns") > 0).drop("typed"))
    typed_table.replace(
        converted_df.select("typed.*", "bad_columns"), source_df.count()
    )
