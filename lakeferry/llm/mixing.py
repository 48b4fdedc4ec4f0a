"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents, reshuffled for each epoch. A document's virtual finish
time is its queue's cumulative token count, including the document, divided by the source's target.
Ordering documents by finish time samples every source in proportion to its target over any
interval of the mix. The mix ends when the token budget is exhausted.

Both prefix sums are partitioned into ranges, of the shuffle hash and of the finish time, that are
balanced by construction. A source of any size is therefore distributed across all tasks, and only
ids and sizes are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName, zero_if_null
from lakeferry.llm.steps import row_key, stored
from lakeferry.operators.ordered import with_row_number
from lakeferry.operators.skew import salted_join
from lakeferry.session import shuffle_task_count

_RANGES_PER_TASK = 8


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zero_if_null(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign `weights` round-robin to the distinct `source`s, in code point order, nulls last."""
    order_by = [F.isnull("source"), F.col("source")]
    numbered = with_row_number(
        sources.withColumn("all", F.lit(0)), ["all"], order_by, "number"
    )
    index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(map(float, weights))), index).alias("weight")
    )


class Mixer:
    """Plans mixes of documents with `doc_id`, `text` and `source`, computing their sizes once.

    A null source is treated as a separate source. Null texts and texts without words have size 0
    and are never selected, and texts are never truncated. Duplicate rows count as one document.
    Finish-time ties are broken by the shuffle hash, so the mix is deterministic for the same rows
    and seed. Empty input gives an empty mix.
    """

    def __init__(
        self, docs: DataFrame, size: Column | None = None, max_epochs: int = 2
    ):
        self._docs, self._max_epochs = docs, max_epochs
        self._ranges = _RANGES_PER_TASK * shuffle_task_count(docs.sparkSession)
        size = word_count("text") if size is None else zero_if_null(size).cast("bigint")
        self.sizes = stored(docs.select(*_key_columns(), size.alias("size")).distinct())
        totals = self.sizes.groupBy("queue.source").agg(
            F.sum("size").alias("source_size")
        )
        self.sources = stored(totals)
        self.total_size = self.sources.agg(zero_if_null(F.sum("source_size"))).first()[
            0
        ]

    def targets(self, weights: DataFrame, budget: float) -> DataFrame:
        """Allocate `budget` across sources by `weight`. Sources without a weight get 0.

        Each `target` is capped at `max_epochs` times its `source_size`, and the excess is
        redistributed to the other sources.
        """
        weights = weights.groupBy(F.struct("source").alias("queue")).agg(
            F.max("weight")
        )
        sources = self.sources.withColumn("queue", F.struct("source"))
        sources = stored(sources.join(weights.toDF("queue", "weight"), "queue", "left"))
        weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        cap = (self._max_epochs * F.col("source_size")).cast("double")

        # Water-filling: redistribute the excess to uncapped sources until no more reach their cap.
        per_weight, prev_capped = 0.0, None
        while True:
            is_capped = (weight > 0) & (cap <= per_weight * weight)
            num_capped, spent, active_weight = sources.agg(
                F.count_if(is_capped),
                zero_if_null(F.sum(F.when(is_capped, cap))),
                F.sum(F.when(~is_capped, weight)),
            ).first()
            if num_capped == prev_capped or not active_weight:
                target = F.least(cap, per_weight * weight).alias("target")
                return sources.select("queue", "source", "source_size", target)
            per_weight = max(per_weight, (budget - spent) / active_weight)
            prev_capped = num_capped

    def schedule(self, targets: DataFrame, seed: int = 0) -> DataFrame:
        """Return one row per document occurrence, with `key`, `size`, `epoch` and token `offset`.

        The budget is the sum of the targets. A document that crosses the budget boundary is
        included if at least half of it fits.
        """
        budget = targets.agg(
            zero_if_null(F.sum(F.col("target").cast("decimal(38,6)")))
        ).first()[0]
        active_targets = targets.where(F.col("target") > 0).select("queue", "target")
        queued = (
            salted_join(
                self.sizes.where(F.col("size") > 0), active_targets, ["queue"], "key"
            )
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(self._max_epochs - 1)))
            )
            .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
        )
        hash_range = F.floor(
            (F.col("epoch") * 2 + F.col("draw") / 2.0**64) * self._ranges
        )
        queued = _with_prefix_sum(
            stored(queued), ["queue"], hash_range, ["draw", "key", "size"]
        )
        timed = stored(
            queued.withColumn("finish", F.col("prefix_sum") / F.col("target"))
        )

        # All targets are reached at time 1. Log-scale the ranges to limit their number beyond that.
        finish_range = F.floor(F.log1p("finish") * self._ranges)
        ordered = _with_prefix_sum(
            timed, [], finish_range, ["finish", "draw", "queue", "key"]
        )
        offset = F.col("prefix_sum") - F.col("size")
        within_budget = ordered.where(offset + F.col("size") / 2 <= float(budget))
        return within_budget.select(
            "key", "queue", "size", "epoch", offset.alias("offset")
        )

    def documents(self, schedule: DataFrame) -> DataFrame:
        """Return scheduled documents in order, adding or replacing `mix_epoch` and `mix_offset`."""
        occurrences = schedule.groupBy("key", "queue").agg(
            F.collect_list(F.struct("epoch", "offset")).alias("uses")
        )
        is_first = (
            F.row_number().over(Window.partitionBy("key", "queue").orderBy("key")) == 1
        )
        scheduled_docs = (
            stored(occurrences)
            .hint("merge")
            .join(
                self._docs.select(*_key_columns(), F.struct("*").alias("doc")),
                ["key", "queue"],
            )
            .withColumn("once", is_first)
            .where("once")
            .select("doc", F.inline("uses"))
        )
        output_row = F.col("doc").withField("mix_epoch", F.col("epoch"))
        output_row = output_row.withField("mix_offset", F.col("offset"))
        return (
            scheduled_docs.select(output_row.alias("doc"))
            .select("doc.*")
            .orderBy("mix_offset")
        )


def _key_columns() -> list[Column]:
    """Return the `key` and `queue` columns. Wrapping `source` in a struct makes joins null-safe."""
    return [row_key().alias("key"), F.struct("source").alias("queue")]


def _with_prefix_sum(
    df: DataFrame, keys: Sequence[str], range_id: Column, order_by: Sequence[str]
) -> DataFrame:
    """Set `prefix_sum` to the cumulative `size` per key, ordered by `range_id`, then `order_by`."""
    ranged = df.withColumn("range", range_id)
    prior = (
        Window.partitionBy(*keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = ranged.groupBy(*keys, "range").agg(
        F.sum(F.sum("size")).over(prior).alias("carried")
    )
    window = Window.partitionBy(*keys, "range").orderBy(*order_by)
    cumsum = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = ranged.join(offsets, [*keys, "range"])
    return joined.withColumn("prefix_sum", zero_if_null("carried") + cumsum).drop(
        "range", "carried"
    )
