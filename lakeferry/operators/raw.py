"""Conversions between source rows and the all-string rows of raw warehouse tables."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakeferry.functions.clock import timestamp_ntz_lit
from lakeferry.functions.columns import (
    column,
    prevent_pushdown,
    deduplicate_column_names,
    quoted,
)
from lakeferry.functions.text import as_text, truncate_to_bytes, from_text
from lakeferry.settings import LARGE_VALUE_BYTES

# The load timestamp and the CDC operation (insert, update or delete).
LOADED_AT = "loaded_at"
OP = "Op"
# Lineage columns: the source lake file and the row number within it.
FILE_ID = "_file_id"
ROW_NO = "_row_no"


def find_op_column(names: Iterable[str]) -> str | None:
    """Return the op column in `names`, matched case-insensitively, or None."""
    return next((name for name in names if name.lower() == OP.lower()), None)


def op_first(names: Sequence[str]) -> list[str]:
    """Return the distinct `names` with the op column first, adding it if missing."""
    return list(dict.fromkeys([find_op_column(names) or OP, *names]))


def cast_to_string(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast all columns except `keep` to string, so source type changes can't break a load."""
    fields = [field for field in df.schema if field.name not in keep]
    return df.withColumns({f.name: as_text(column(f.name), f.dataType) for f in fields})


def ensure_op_column(df: DataFrame, name: str = OP) -> DataFrame:
    """Prepend a null op column if none exists (case-insensitive), as in snapshot files."""
    if find_op_column(df.columns):
        return df
    return df.select(F.lit(None).cast("string").alias(name), "*")


def with_load_time(
    df: DataFrame, ts: datetime | Column, name: str = LOADED_AT
) -> DataFrame:
    """Prepend the load timestamp. A source column of the same name gets a trailing underscore."""
    renamed = df.toDF(*deduplicate_column_names(df.columns, taken=[name]))
    return renamed.select(
        (ts if isinstance(ts, Column) else timestamp_ntz_lit(ts)).alias(name), "*"
    )


def align_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast columns to match `target_schema`, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def align_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return quoted(field.name)
        value = column(field.name) if field.name in source_types else F.lit(None)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(align_column, target_schema))


def truncate_large_values(
    df: DataFrame, columns: Sequence[str], max_bytes: int = LARGE_VALUE_BYTES
) -> DataFrame:
    """Truncate `columns` to `max_bytes`, ignoring any that are not in `df`."""
    fields = [field for field in df.schema if field.name in columns]
    truncated = {
        f.name: truncate_to_bytes(column(f.name), f.dataType, max_bytes) for f in fields
    }
    return df.withColumns(truncated)


def find_truncated_values(
    df: DataFrame, keys: Sequence[str], name: str, max_bytes: int = LARGE_VALUE_BYTES
) -> DataFrame:
    """Report each value `truncate_large_values` would truncate, with sizes and `kept` prefix."""
    value = column(name)
    return (
        df.where(F.octet_length(value) > max_bytes)
        .withColumn(
            "kept", truncate_to_bytes(value, df.schema[name].dataType, max_bytes)
        )
        .select(
            *map(quoted, keys),
            F.lit(name).alias("column_name"),
            F.octet_length(value).cast("bigint").alias("original_bytes"),
            F.octet_length("kept").cast("bigint").alias("kept_bytes"),
            (F.length(value) - F.length("kept")).cast("bigint").alias("lost_chars"),
            "kept",
        )
    )


def with_typed_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add `typed`, the strictly parsed string columns, and `bad_columns`, those that fail."""
    typed = F.struct(
        *(from_text(column(f.name), f.dataType).alias(f.name) for f in schema)
    )
    parse_failures = [
        F.when(column(name).isNotNull() & F.col("typed")[name].isNull(), name)
        for name in sorted(schema.names)
    ]
    return df.withColumn("typed", prevent_pushdown(typed)).withColumn(
        "bad_columns", F.array_compact(F.array(*parse_failures))
    )


def deduplicate_loaded_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows, ignoring load time and lineage, and count occurrences in `copies`.

    Each group keeps its earliest load time and lowest (file ID, row number). Existing `copies`
    counts are summed, so the operation is idempotent.
    """
    data_cols = list(map(quoted, df.drop(LOADED_AT, "copies", FILE_ID, ROW_NO).columns))
    weight = F.coalesce("copies", F.lit(1)) if "copies" in df.columns else F.lit(1)
    return df.groupBy(*data_cols).agg(
        F.min(LOADED_AT).alias(LOADED_AT),
        F.sum(weight).alias("copies"),
        F.min(FILE_ID).alias(FILE_ID),
        F.min_by(ROW_NO, F.struct(FILE_ID, ROW_NO)).alias(ROW_NO),
    )


def signature_counts(
    lake_df: DataFrame, raw_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return `in_lake` and `in_warehouse` row counts, grouped by `columns` cast to string."""
    signature = [quoted(name) for name in columns]
    lake_side = cast_to_string(lake_df.select(*signature)).withColumn(
        "_from_lake", F.lit(True)
    )
    raw_side = raw_df.select(*signature).withColumn("_from_lake", F.lit(False))
    return (
        lake_side.unionByName(raw_side)
        .groupBy(*signature)
        .agg(
            F.count_if("_from_lake").alias("in_lake"),
            F.count_if(~F.col("_from_lake")).alias("in_warehouse"),
        )
    )
