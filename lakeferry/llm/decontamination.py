"""Detect benchmark passages in training documents, tolerating some word substitutions.

A spaced seed is the hash of the words that a fixed mask selects from a span of text, so it is
unaffected by substitutions at the positions the mask ignores. Benchmark items and documents are
joined on their seeds, and the two texts are compared word by word around each hit, ignoring case
and punctuation. Each seed row includes the hashes of the surrounding words, so no text is shuffled.
A fixed-size Bloom filter drops almost all non-matching document seeds before the join.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName, prevent_pushdown
from lakeferry.llm.ragged import GOLDEN_GAMMA, mix64, build_struct_lists
from lakeferry.llm.steps import select_keyed_texts, stored, make_text_udf, join_results
from lakeferry.llm.words import tokenize_alphanumeric
from lakeferry.operators.skew import salted_join

# For any 4 substitutions in 16 words, at least one of these masks can be aligned to avoid them all.
MASKS = (
    "111111",
    "11101011",
    "110011011",
    "11001000111",
    "1100000011011",
    "1100100000111",
)
# The Bloom filter has 2^20 64-bit words (8 MB). Each seed sets three bits in a single word.
_FILTER_WORD_BITS = 20
_FILTER_PROBES = (0, 6, 12)
_SEEDS_TYPE = "array<struct<seed: bigint, place: int, n_words: int, context: binary>>"

SeedPredicate = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SpacedSeeds:
    """A spaced-seed matcher. An overlap is `window` aligned words, at least `min_matches` equal.

    An item shorter than the window must match in the same proportion, and in at least `exact_words`
    words (or in full, if it has fewer). An item shorter than every mask cannot be detected. The
    default masks detect every full-window overlap.
    """

    masks: tuple[str, ...] = MASKS
    window: int = 16
    min_matches: int = 12
    exact_words: int = 8

    def __post_init__(self):
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("a mask must start and end with 1, and fit in the window")

    def of(self, text: ColumnOrName, predicate: SeedPredicate | None = None) -> Column:
        """Return each `seed` that passes `predicate`, with its start (`place`) and `context`."""

        def extract_seeds(texts: pa.Array) -> pa.Array:
            word_hashes = tokenize_alphanumeric(texts).hashes
            # Make word hashes nonzero so that padding never matches and no seed spans two texts.
            word_hashes.values |= np.uint64(1)
            padded, text_offsets = word_hashes.padded(self.window)
            seeds_by_mask = [
                self._masked(padded, i, predicate) for i in range(len(self.masks))
            ]
            seeds, positions = map(np.concatenate, zip(*seeds_by_mask))
            order = np.argsort(positions, kind="stable")
            seeds, positions = seeds[order], positions[order]
            text_indices = np.searchsorted(text_offsets, positions, "right") - 1
            contexts = sliding_window_view(
                padded.astype(np.uint32), 2 * self.window - 1
            )
            return build_struct_lists(
                text_indices,
                len(texts),
                seed=seeds.view(np.int64),
                place=(positions - text_offsets[text_indices]).astype(np.int32),
                n_words=word_hashes.sizes()[text_indices].astype(np.int32),
                context=_as_binary(contexts[positions - self.window + 1]),
            )

        return make_text_udf(extract_seeds, _SEEDS_TYPE)(text)

    def matches(self, context: ColumnOrName, other_context: ColumnOrName) -> Column:
        """Return the maximum number of matching words in any window around a hit."""

        def count_matches(contexts: pa.Array, other_contexts: pa.Array) -> pa.Array:
            left, right = (
                _as_matrix(side, 2 * self.window - 1)
                for side in (contexts, other_contexts)
            )
            prefix_sums = np.pad(
                (left == right) & (left != 0), ((0, 0), (1, 0))
            ).cumsum(1, np.int32)
            return pa.array(
                (prefix_sums[:, self.window :] - prefix_sums[:, : -self.window]).max(
                    1, initial=0
                )
            )

        return F.arrow_udf(count_matches, "int")(context, other_context)

    def required_matches(self, item_words: Column) -> Column:
        proportional_min = F.ceil(item_words * self.min_matches / self.window)
        short_item_min = F.greatest(
            proportional_min, F.least(item_words, F.lit(self.exact_words))
        )
        return F.least(short_item_min, F.lit(self.min_matches))

    def _masked(
        self, padded: np.ndarray, mask_index: int, predicate: SeedPredicate | None
    ) -> tuple:
        """Compute the seeds and their positions for a single mask."""
        mask = self.masks[mask_index]
        count = len(padded) - len(mask) + 1
        seeds = np.full(count, mask_index + 1, np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            seeds += padded[offset : offset + count]
            seeds *= GOLDEN_GAMMA
        seeds = mix64(seeds)
        positions = (
            np.arange(count) if predicate is None else np.flatnonzero(predicate(seeds))
        )
        positions = positions[
            (padded[positions] != 0) & (padded[positions + len(mask) - 1] != 0)
        ]
        return seeds[positions], positions


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping document (`doc_id`, `text`) and item (`item_id`, `text`).

    Each row has the document's `key`, `doc_id`, `item_id`, the `matches` of the best window, and
    `first_word` and `last_word`, the first and last document positions where a verified seed
    starts. Texts are scanned in full, and null or empty texts never overlap. Duplicate rows on
    either side are reported once, null ids are reported as null, and other columns are ignored.
    An empty input produces no rows.
    """
    item_seeds = (
        benchmark.select("item_id", F.inline(seeds.of("text"))).drop("place").distinct()
    )
    item_seeds = stored(
        item_seeds.toDF("item_id", "seed", "item_words", "item_context")
    )
    doc_seeds = select_keyed_texts(docs).select(
        "key", F.inline(seeds.of("text", _build_seed_filter(item_seeds)))
    )
    matches = prevent_pushdown(seeds.matches("context", "item_context"))
    return (
        salted_join(stored(doc_seeds.drop("n_words")), item_seeds, ["seed"], "key")
        .withColumn("matches", matches)
        .where(F.col("matches") >= seeds.required_matches(F.col("item_words")))
        .groupBy("key", "key.doc_id", "item_id")
        .agg(
            F.max("matches").alias("matches"),
            F.min("place").alias("first_word"),
            F.max("place").alias("last_word"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows of `docs` that overlap a benchmark item, preserving all columns."""
    contaminated = stored(
        find_benchmark_overlaps(docs, benchmark, seeds).groupBy("key").count()
    )
    return join_results(docs, contaminated).where(F.isnull("count")).select("doc.*")


def _build_seed_filter(item_seeds: DataFrame) -> SeedPredicate:
    """Build a Bloom filter over `item_seeds`. Its false positive rate grows with the item count."""
    seed = F.col("seed")
    shift = 64 - _FILTER_WORD_BITS
    probes = F.array(
        *(F.shiftright(seed, probe).bitwiseAND(63) for probe in _FILTER_PROBES)
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("probe").cast("int")
    )
    nonzero_words = (
        item_seeds.withColumn("probe", F.explode(probes))
        .groupBy(F.shiftrightunsigned(seed, shift).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << _FILTER_WORD_BITS, np.uint64)
    bitset[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    broadcast_bitset = item_seeds.sparkSession.sparkContext.broadcast(bitset)

    def may_contain(seeds: np.ndarray) -> np.ndarray:
        bits = broadcast_bitset.value[(seeds >> np.uint64(shift)).view(np.int64)]
        all_bits_set = np.ones(len(seeds), np.uint64)
        for probe in _FILTER_PROBES:
            all_bits_set &= bits >> (seeds >> np.uint64(probe) & np.uint64(63))
        return all_bits_set

    return may_contain


def _as_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.cast(pa.binary())


def _as_matrix(rows: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), np.uint32).reshape(-1, width)
