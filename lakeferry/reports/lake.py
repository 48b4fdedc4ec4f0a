"""Data profiling and schema drift reports. `rows` are lake rows with a `folder` column."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import column
from lakeferry.functions.text import fingerprint
from lakeferry.operators.ordered import with_lag
from lakeferry.operators.raw import OP
from lakeferry.plans.lake import FILE_ORDER, data_files, is_readable
from lakeferry.plans.schema import merged_schemas
from lakeferry.sinks.scratch import materialize

_COLUMN_KEY = ["folder", "column_name"]
_COLUMN_STATS_TYPE = """struct<column_name: string, sql_name: string, filled_rows: bigint,
    min_value: string, max_value: string>"""
# HyperLogLog with 2^14 registers: a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_BITS = 14
# Row hashes are summed in chunks small enough to avoid decimal overflow.
_HASH_CHUNKS = 4
_HEX_DIGITS_PER_CHUNK = 15


def merged_columns(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each folder's merged schema with the non-null count (`filled_rows`) per column."""
    counts = (
        _explode_cells(rows)
        .groupBy(*_COLUMN_KEY)
        .agg(F.count("val").alias("filled_rows"))
    )
    return (
        merged_schemas(data_files(listing)).join(counts, _COLUMN_KEY, "left").fillna(0)
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Profile each column with exact counts, max byte length and an approximate distinct count."""
    value = F.col("val")
    # Hash values first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
    )
    return (
        _explode_cells(rows)
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.count("*").alias("cell_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(value == "").alias("empty_count"),
            F.max(F.octet_length(value)).cast("bigint").alias("max_bytes"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )


def estimate_changed_keys(rows: DataFrame, days: int = 7) -> DataFrame:
    """Estimate the distinct IDs changed per day and over a trailing window of `days` days."""
    window = (
        Window.partitionBy("folder")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        rows.where(F.isnotnull("op"))
        .groupBy("folder", F.to_date("updated").alias("day"))
        .agg(
            F.count("*").alias("changes"),
            F.hll_sketch_agg("id", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("day_keys", F.hll_sketch_estimate("sketch"))
        .withColumn(
            "week_keys", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))
        )
        .drop("sketch")
    )


def schema_drift(listing: DataFrame) -> DataFrame:
    """Detect columns added, dropped, re-added or retyped between consecutive files in a folder."""
    columns = F.filter("footer", lambda field: field["name"] != OP)
    files = data_files(listing.where(is_readable())).withColumn("columns", columns)
    sort_key = F.struct(*FILE_ORDER)
    old_field = F.col("old")
    new_field = F.col("new")

    # Compare whole field structs to distinguish a column of unknown type from a missing column.
    field_maps = (
        F.map_from_arrays(f"{footer}.name", footer) for footer in ("before", "columns")
    )
    field_pairs = F.map_values(
        F.map_zip_with(*field_maps, lambda name, a, b: F.struct(name, a, b))
    )
    schema_changes = (
        with_lag(files, ["folder"], FILE_ORDER, F.col("columns"), "before")
        .where(F.col("before") != F.col("columns"))
        .select("*", F.inline(field_pairs).alias("column_name", "old", "new"))
        .where(~F.equal_null(old_field, new_field))
    )
    first_seen = (
        files.groupBy("folder", "columns")
        .agg(F.min(sort_key).alias("first_seen"))
        .withColumn("column_name", F.explode("columns.name"))
        .groupBy(*_COLUMN_KEY)
        .agg(F.min("first_seen").alias("first_seen"))
    )
    drift_type = (
        F.when(new_field.isNull(), "dropped")
        .when(old_field.isNotNull(), "retyped")
        .when(F.col("first_seen") < sort_key, "readded")
        .otherwise("added")
    )
    return schema_changes.join(first_seen, _COLUMN_KEY).select(
        "file_id",
        "column_name",
        "folder",
        "modified_at",
        drift_type.alias("drift"),
        old_field["data_type"].alias("old_type"),
        new_field["data_type"].alias("new_type"),
    )


def duplicate_files(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Find files with the same rows, in any order, as an earlier file in the same folder.

    A file's checksum sums 240 bits of each row's SHA-256 hash. Sums are order-independent and
    support partial aggregation, so data rows are never shuffled or compared pairwise.
    """
    checksums = (
        rows.withColumn("hash", fingerprint("op", "updated", "id", "cells"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("row_count"),
            F.array(*map(_hash_sum, range(_HASH_CHUNKS))).alias("content"),
        )
    )
    files = materialize(data_files(listing).drop("footer").join(checksums, "file_id"))
    dedup_keys = ["folder", "row_count", "content"]
    originals = (
        files.groupBy(*dedup_keys)
        .agg(
            F.min_by("file_id", F.struct(*FILE_ORDER)).alias("original_file_id"),
            F.count("*").alias("files"),
        )
        .where(F.col("files") > 1)
    )
    # Materialize both sides of the join so AQE can split a skewed group of duplicates.
    return (
        files.join(materialize(originals), dedup_keys)
        .where(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "folder", "original_file_id", "row_count")
    )


def _hash_sum(piece: int) -> Column:
    hex_chunk = F.substring(
        "hash", 1 + piece * _HEX_DIGITS_PER_CHUNK, _HEX_DIGITS_PER_CHUNK
    )
    return F.sum(F.conv(hex_chunk, 16, 10).cast("decimal(28)"))


def _explode_cells(rows: DataFrame) -> DataFrame:
    return rows.select("folder", F.inline("cells").alias("column_name", "val"))


def column_stats(raw_rows: DataFrame, sql_names: Mapping[str, str]) -> DataFrame:
    """Compute one row of statistics per string column of a raw table in a single scan.

    `sql_names` maps each column name to its SQL name.
    """
    structs = (
        F.struct(
            F.lit(name),
            F.lit(sql_name),
            *(f(column(sql_name)) for f in (F.count, F.min, F.max)),
        )
        for name, sql_name in sql_names.items()
    )
    stats = F.array(*(struct.cast(_COLUMN_STATS_TYPE) for struct in structs)).cast(
        f"array<{_COLUMN_STATS_TYPE}>"
    )
    totals = F.count("*").alias("row_count"), F.count_if(F.col(OP) == "D").alias(
        "deletes"
    )
    summary = raw_rows.agg(*totals, stats.alias("figures"))
    return summary.select("row_count", "deletes", F.inline("figures"))
