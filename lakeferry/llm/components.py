"""Compute a graph's connected components without collecting any component into a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.steps import stored
from lakeferry.operators.skew import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest id in its component.

    Root nodes are omitted. In each iteration, every node picks its smallest neighbour as its parent
    and shortcuts to its grandparent, and all other edges move to the parents of their endpoints
    (Liu and Tarjan, 2019). The edge count never grows, and a path of n nodes converges in about
    log n iterations.
    """
    edges = _materialize_canonical_edges(
        edges.toDF("one", "other").withColumn("moved", F.lit(True))
    )
    while not edges.where("moved").isEmpty():
        edges = _materialize_canonical_edges(_relink_to_parents(edges.drop("moved")))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _materialize_canonical_edges(edges: DataFrame) -> DataFrame:
    """Materialize the deduplicated edges, oriented from `high` to `low`, without self-loops."""
    endpoints = F.greatest("one", "other").alias("high"), F.least("one", "other").alias(
        "low"
    )
    grouped = edges.where(F.col("one") != F.col("other")).groupBy(*endpoints)
    return stored(grouped.agg(F.max("moved").alias("moved")))


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low"))
    joined = salted_join(edges, parents.toDF("high", "high_parent"), ["high"], "low")
    joined = salted_join(
        joined, parents.toDF("low", "low_parent"), ["low"], "high", "left", edges
    )
    is_parent_edge = F.col("low") == F.col("high_parent")
    return joined.select(
        F.when(is_parent_edge, F.col("high"))
        .otherwise(F.col("high_parent"))
        .alias("one"),
        F.coalesce("low_parent", "low").alias("other"),
        (~is_parent_edge | F.isnotnull("low_parent")).alias("moved"),
    )
