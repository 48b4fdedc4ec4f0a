"""Window functions that stay parallel when the data is skewed on the partition key.

A regular window sorts each key's rows in one task. Here a skewed key is range-partitioned into
slices by its sort order. The window runs per slice, and the values carried over from other slices
(their last row, their sum) come from an aggregate with one row per slice. Sampling only determines
the slice boundaries: every row is processed, and results are exact for any boundaries.

`order_by` must be unique within a key. The input is scanned more than once, so materialize it
first unless it is a plain scan.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakeferry.functions.columns import ColumnOrName, zero_if_null, quoted
from lakeferry.functions.text import TIMESTAMP_FORMAT_OPTIONS
from lakeferry.session import shuffle_task_count

# Session setting: keys with fewer rows than this are not split.
MIN_SLICE_ROWS = "spark.lakeferry.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 20_000
_MAX_SLICES = 8192
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32

Order = Sequence[ColumnOrName]


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, name: str
) -> DataFrame:
    """Add `value` from the previous row of the same key, or null for the first row."""
    return _with_adjacent_value(df, keys, order_by, value, name, descending=False)


def with_lead(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, name: str
) -> DataFrame:
    """Add `value` from the next row of the same key, or null for the last row."""
    return _with_adjacent_value(df, keys, order_by, value, name, descending=True)


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    name: str,
    descending: bool = False,
) -> DataFrame:
    """Add the running sum of `value` per key, including the current row. Nulls count as 0."""
    window = _SlicedWindow(df, keys, order_by, descending)
    running_window = window.within_slice.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_slices = window.across_slices.rowsBetween(Window.unboundedPreceding, -1)
    return window.add(
        name,
        within=F.sum(value).over(running_window),
        carry=F.sum(F.sum(value)).over(preceding_slices),
        combine=lambda within, carry: zero_if_null(within) + zero_if_null(carry),
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    name: str,
    descending: bool = False,
) -> DataFrame:
    """Add a 1-based bigint row number within each key."""
    return with_running_sum(df, keys, order_by, F.lit(1), name, descending)


def _with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    name: str,
    descending: bool,
) -> DataFrame:
    window = _SlicedWindow(df, keys, order_by, descending)
    # Wrap in a struct to distinguish a null value in the adjacent row from no adjacent row.
    wrapped = F.struct(value.alias("value"))
    last_in_slice = (F.min_by if descending else F.max_by)(wrapped, F.struct(*order_by))
    return window.add(
        name,
        within=F.lag(wrapped).over(window.within_slice),
        carry=F.lag(last_in_slice).over(window.across_slices),
        combine=lambda within, carry: F.coalesce(within, carry)["value"],
    )


def range_index(df: DataFrame, order_by: Order, bounds: Sequence[tuple]) -> Column:
    """Count the sorted `bounds` at or below a row. Each has one value per `order_by` column."""
    sort_key = F.struct(*order_by)
    schema = df.select(sort_key).schema[0].dataType
    bounds_json = json.dumps(
        [dict(zip(schema.names, bound)) for bound in bounds], default=str
    )
    return _bisect_right(
        F.from_json(F.lit(bounds_json), ArrayType(schema)), len(bounds), sort_key
    )


class _SliceAssignment(NamedTuple):
    """Whether a row's key is split, and its slice number, non-decreasing in the key's order."""

    is_cut: Column
    slice_number: Column


class _SlicedWindow:
    """Within-slice and cross-slice windows that emulate one window over `keys` and `order_by`."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Order, descending: bool
    ):
        self._rows = df
        self._keys = [quoted(key) for key in keys]
        self._cuts = _plan_slices(df, self._keys, order_by)
        direction = F.desc if descending else F.asc
        partition_cols = [*self._keys, "_slice"] if self._cuts else self._keys
        self.within_slice = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_by)
        )
        self.across_slices = Window.partitionBy("_key").orderBy(direction("_slice"))

    def add(
        self,
        name: str,
        within: Column,
        carry: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add a column combining the result `within` a slice with the `carry` from earlier ones."""
        if not self._cuts:
            return self._rows.withColumn(name, combine(within, F.lit(None)))
        # Wrap the keys in a struct to make the join null-safe.
        join_keys = {"_key": F.struct(*self._keys), "_slice": F.when(*self._cuts)}
        skewed_df = self._rows.where(self._cuts.is_cut).withColumns(join_keys)
        # Safe to broadcast: at most two rows per boundary, and up to about _MAX_SLICES boundaries.
        carry_df = F.broadcast(skewed_df.groupBy(*join_keys).agg(carry.alias("_carry")))
        return (
            self._rows.withColumns(join_keys)
            .withColumn("_within", within)
            .join(carry_df, list(join_keys), "left")
            .withColumn(name, combine(F.col("_within"), F.col("_carry")))
            .drop(*join_keys, "_within", "_carry")
        )


def _plan_slices(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> _SliceAssignment | None:
    """Split skewed keys into slices of about `slice_rows` rows; return None if there are none."""
    spark = df.sparkSession
    total = df.count()
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
    slice_rows = max(
        min_rows,
        total // min(_SLICES_PER_TASK * shuffle_task_count(spark), _MAX_SLICES),
    )
    if total <= slice_rows:
        return None

    key_hash = F.xxhash64(*keys)
    sort_key = F.struct(key_hash.alias("key_hash"), F.struct(*order_by).alias("order"))
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    # The sample is limited to about _MAX_SLICES * _SAMPLES_PER_SLICE rows for any input size.
    sample_df = df.select(sort_key.alias("place")).sample(stride / slice_rows, seed=0)
    key_window = Window.partitionBy("place.key_hash").orderBy("place")
    bound_rows = (
        sample_df.withColumn("number", F.row_number().over(key_window))
        .where(F.col("number") % stride == 0)
        .select(
            "place.key_hash",
            F.to_json("place", TIMESTAMP_FORMAT_OPTIONS).alias("place"),
        )
        .collect()
    )
    if not bound_rows:
        return None

    bounds_json = F.lit(f"[{','.join(row.place for row in bound_rows)}]")
    bounds = F.from_json(
        bounds_json,
        ArrayType(sample_df.schema["place"].dataType),
        TIMESTAMP_FORMAT_OPTIONS,
    )
    return _SliceAssignment(
        is_cut=key_hash.isin({row.key_hash for row in bound_rows}),
        slice_number=_bisect_right(F.sort_array(bounds), len(bound_rows), sort_key),
    )


def _bisect_right(bounds: Column, size: int, value: Column) -> Column:
    """Count how many of the `size` sorted `bounds` are at most `value`, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(size.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(bounds, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return F.aggregate(steps, F.lit(0), advance)
