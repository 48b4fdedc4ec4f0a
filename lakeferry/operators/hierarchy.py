"""Traverse parent-child hierarchies of any depth, with cycle handling.

Every input has one row per `node` and a `parent` that may be null, unknown or part of a cycle.
Traversal uses pointer jumping: each pass joins a node to its furthest known ancestor, which
multiplies the distance covered. A chain of n edges takes about log n passes of one row per node,
and the transitive closure is never built. Each pass is materialized to shared storage, and joins
are salted to handle skew from ancestors with many descendants.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import is_true
from lakeferry.operators.frames import union_all
from lakeferry.operators.skew import KeySalter, salted_join
from lakeferry.sinks.scratch import materialize

_JUMPS_PER_PASS = 3
# Traversal states.
_OPEN, _ENDED, _LOOPED = "open", "ended", "looped"


def find_roots(nodes: DataFrame) -> DataFrame:
    """Add each node's root (`top`), its `depth` and whether it reaches a cycle (`looped`).

    A root is a node whose parent is null or unknown. If a path enters a cycle, `top` is the cycle's
    smallest node and `depth` is null. `top` therefore identifies the connected component.
    """
    state = F.col("_state")
    jump_cols = _pointer_jump_columns()
    is_open = state == _OPEN
    paths = materialize(_initial_walks(nodes))
    resolved = [paths.where(~is_open)]
    while not (paths := paths.where(is_open)).isEmpty():
        lookup = union_all([paths, *resolved]).select(
            F.col("node").alias("top"), F.struct(*jump_cols).alias("_next")
        )
        salter = KeySalter(paths, ["top"])
        for _ in range(_JUMPS_PER_PASS):
            paths = (
                salter.join(paths, lookup, "node", "left")
                .withColumns(jump_cols)
                .drop("_next")
            )
        paths = materialize(paths)
        resolved.append(paths.where(~is_open))
    return union_all(resolved).select(
        *nodes.columns,
        "top",
        F.when(state == _ENDED, F.col("depth")).alias("depth"),
        (state == _LOOPED).alias("looped"),
    )


def _initial_walks(nodes: DataFrame) -> DataFrame:
    """Initialize each node's path with one hop, or zero if its parent is null or unknown."""
    parents = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("_linked"))
    has_parent = is_true("_linked")
    return salted_join(nodes, parents, ["parent"], "node", "left").select(
        *nodes.columns,
        F.when(has_parent, F.col("parent")).otherwise(F.col("node")).alias("top"),
        has_parent.cast("bigint").alias("depth"),
        F.col("parent").alias("_smallest"),
        F.when(has_parent, _OPEN).otherwise(_ENDED).alias("_state"),
    )


def _pointer_jump_columns() -> dict[str, Column]:
    """Return the column updates that extend a path by `_next`, the path from its endpoint."""
    top, depth, min_node, state = map(F.col, ("top", "depth", "_smallest", "_state"))
    next_path = F.col("_next")
    is_done = state != _OPEN
    # Two consecutive segments with the same minimum node have traversed a full cycle.
    is_cycle = (next_path["_state"] == _OPEN) & (next_path["_smallest"] == min_node)
    return {
        "top": F.when(is_done, top)
        .when(is_cycle, min_node)
        .otherwise(next_path["top"]),
        "depth": F.when(is_done, depth).otherwise(depth + next_path["depth"]),
        "_smallest": F.least(min_node, next_path["_smallest"]),
        "_state": F.when(is_done, state)
        .when(is_cycle, _LOOPED)
        .otherwise(next_path["_state"]),
    }


def rollup_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures` over each node and its descendants, counting each node once."""
    paths = find_roots(nodes.select("node", "parent", *measures))
    is_root = F.col("node") == F.col("top")
    # Break each cycle at its root. A marker on the root's parent then propagates to all members.
    forest = paths.select(
        "node", F.when(~is_root, F.col("parent")).alias("above"), *measures
    )
    cycle_markers = paths.where(is_root & F.col("looped")).select(
        F.col("parent").alias("node"), F.lit(1).alias("_on_loop")
    )
    totals = _subtree_sums(union_all([forest, cycle_markers]), [*measures, "_on_loop"])
    # All members of a cycle have the same descendants, so each gets the root's totals.
    cycle_nodes = totals.where(F.isnotnull("_on_loop"))
    cycle_totals = (
        cycle_nodes.select("node")
        .join(paths.select("node", "top"), "node")
        .join(cycle_nodes.withColumnRenamed("node", "top"), "top")
    )
    return union_all([totals.where(F.isnull("_on_loop")), cycle_totals]).select(
        "node", *measures
    )


def _subtree_sums(forest: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures` over each subtree using pointer doubling.

    After pass k, a node includes descendants under 2^k hops away and points to its 2^k-th ancestor.
    """
    aggregates = [
        F.max("above").alias("above"),
        *(F.sum(name).alias(name) for name in measures),
    ]
    while True:
        totals = materialize(forest.groupBy("node").agg(*aggregates))
        active_nodes = totals.where(F.isnotnull("above"))
        if active_nodes.isEmpty():
            return totals.drop("above")
        contributions = active_nodes.drop("node").withColumnRenamed("above", "node")
        edges = active_nodes.select("node", "above")
        first_jump = edges.toDF("node", "via")
        second_jump = edges.toDF("via", "above")
        doubled_edges = salted_join(first_jump, second_jump, ["via"], "node").drop(
            "via"
        )
        forest = union_all([totals.drop("above"), contributions, doubled_edges])


def find_nearest_covering_ancestor(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, find the nearest ancestor of `start` with `capacity` of at least `need`.

    Adds `found` and `hops`. Both are null if traversal ends or revisits a node without a match.
    The start node never satisfies its own request.
    """
    jump_tables = _build_capacity_jump_tables(nodes)
    current = F.col("_at")
    ancestor = F.col("_above")
    hops = F.col("hops")
    has_capacity = is_true(F.col("_best") >= F.col("need"))
    should_jump = ancestor.isNotNull() & ~has_capacity

    def join_jump_table(paths: DataFrame, level: int) -> DataFrame:
        paths = materialize(paths.withColumn("_request", F.xxhash64(*requests.columns)))
        return salted_join(paths, jump_tables[level], ["_at"], "_request", "left")

    # Binary lifting: skip ever shorter segments that lack capacity to stop just below the match.
    paths = requests.withColumns(
        {"_at": F.col("start"), "hops": F.lit(1).cast("bigint")}
    )
    for level in reversed(range(len(jump_tables) - 1)):
        paths = join_jump_table(paths, level).select(
            *requests.columns,
            F.when(should_jump, ancestor).otherwise(current).alias("_at"),
            F.when(should_jump, hops + 2**level).otherwise(hops).alias("hops"),
        )
    is_found = has_capacity & (ancestor != F.col("start"))
    return join_jump_table(paths, 0).select(
        *requests.columns,
        F.when(is_found, ancestor).alias("found"),
        F.when(is_found, hops).alias("hops"),
    )


def _build_capacity_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build tables of each node's 2^k-th ancestor (`_above`) and max capacity up to it (`_best`).

    Stops once doubling the distance raises no node's maximum, as further levels can't either.
    """
    edges = nodes.select("node", "parent").toDF("_at", "_above")
    capacities = nodes.select("node", "capacity").toDF("_above", "_best")
    jump_tables = [
        materialize(edges.join(capacities, "_above").select("_at", "_above", "_best"))
    ]
    max_capacity = F.greatest("_near", "_far")
    while True:
        first_jump = jump_tables[-1].toDF("_at", "_via", "_near")
        second_jump = jump_tables[-1].toDF("_via", "_above", "_far")
        next_level = salted_join(first_jump, second_jump, ["_via"], "_at", "left")
        next_level = materialize(next_level.withColumn("_best", max_capacity))
        if next_level.where(~F.equal_null("_best", "_near")).isEmpty():
            return jump_tables
        jump_tables.append(next_level.select("_at", "_above", "_best"))
