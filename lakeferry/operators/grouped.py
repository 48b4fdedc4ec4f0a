"""Deduplicate by key, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName, quoted


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key, preserving column order.

    Named `aggregates` are computed over all rows of the key, and add or replace a column. Spark
    can't prune columns through this step, so select the required columns first.
    """
    value_cols = [
        quoted(name) for name in df.columns if name not in (*keys, *aggregates)
    ]
    latest_df = df.groupBy(*map(quoted, keys)).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_cols = dict.fromkeys([*df.columns, *aggregates])
    return latest_df.select("*", "_winner.*").select(*map(quoted, output_cols))
