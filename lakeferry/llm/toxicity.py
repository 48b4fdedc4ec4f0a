"""Detect toxic passages as maximum-scoring segments of token log-odds.

Tokens typical of toxic documents score their log-odds, and all other tokens get a small penalty.
A linear scan finds every segment whose sum is locally maximal, so one abusive paragraph is detected
even in a long clean text. In a clean text of n tokens, K n e^(-λ s) segments are expected to reach
a sum of s by chance (Karlin and Altschul, 1990). Each passage is rated by this E-value, and the
passages' evidence is combined into the document score. `toxicity_training` fits all parameters
from labelled documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import (
    ColumnOrName,
    prevent_pushdown,
    let,
    zero_if_null,
)
from lakeferry.llm.ragged import find, prefix_sums, build_struct_lists
from lakeferry.llm.segments import maximal_segments
from lakeferry.llm.steps import make_text_udf
from lakeferry.llm.words import Words, tokenize_alphanumeric

# A token's features are the whole word and its prefixes, which inflected forms share.
STEM_BYTES = (4, 5, 6, 7)
_FILTER_SHIFT = np.uint64(44)
_SCAN_TYPE = "struct<n_tokens: bigint, segments: array<struct<start: bigint, end: bigint, sum: double>>>"


def token_features(words: Words) -> list[np.ndarray]:
    """Return per-word hashes for each feature type, with 0 where a word lacks the feature."""
    return [words.hashes.values, *map(words.stems, STEM_BYTES)]


@dataclass(frozen=True, eq=False)
class TokenOdds:
    """Sorted predictive `features` with their `log_odds`, and the score of all `other` tokens."""

    features: np.ndarray
    log_odds: np.ndarray
    other: float

    def scan(self, text: ColumnOrName) -> Column:
        """Return a full text's `n_tokens` and maximal `segments` (code point offsets and `sum`)."""
        return make_text_udf(self._scan_all, _SCAN_TYPE)(text)

    def _scan_all(self, texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        scores = self._telling_scores(words)
        hits = np.flatnonzero(scores)
        hit_offsets = np.searchsorted(hits, words.hashes.offsets)
        rows = []
        for text_id in np.flatnonzero(np.diff(hit_offsets)):
            tokens = hits[hit_offsets[text_id] : hit_offsets[text_id + 1]]
            misses_before = tokens - tokens[0] - np.arange(len(tokens))
            sums_before = (
                prefix_sums(scores[tokens], float)[:-1] + self.other * misses_before
            )
            segments = maximal_segments(
                sums_before.tolist(), (sums_before + scores[tokens]).tolist()
            )
            rows += [
                (text_id, tokens[s.first], tokens[s.last], s.high - s.low)
                for s in segments
            ]

        table = np.array(
            rows, [("owner", int), ("first", int), ("last", int), ("sum", float)]
        )
        text_ids = table["owner"]
        segments = build_struct_lists(
            text_ids,
            len(texts),
            start=words.code_points(words.starts[table["first"]], text_ids),
            end=words.code_points(words.ends[table["last"]], text_ids),
            sum=table["sum"],
        )
        n_tokens = words.hashes.sizes()
        return pa.StructArray.from_arrays(
            [n_tokens, segments], ["n_tokens", "segments"]
        )

    def _telling_scores(self, words: Words) -> np.ndarray:
        """Return each token's highest feature log-odds, or 0. A bitmap filter reduces lookups."""
        feature_bitmap = np.zeros(1 << (64 - int(_FILTER_SHIFT)), bool)
        feature_bitmap[self.features >> _FILTER_SHIFT] = True
        scores = np.zeros(len(words.starts))
        for features in token_features(words):
            tokens = np.flatnonzero(feature_bitmap[features >> _FILTER_SHIFT])
            indices = find(self.features, features[tokens])
            tokens = tokens[indices >= 0]
            indices = indices[indices >= 0]
            scores[tokens] = np.maximum(scores[tokens], self.log_odds[indices])
        return scores


@dataclass(frozen=True)
class NullModel:
    """Clean-text model: `rate` (K) segments per token, with exponential `decay` (λ) of sums."""

    rate: float
    decay: float
    significance: float

    def surprise(self, segment: Column, n_tokens: Column) -> Column:
        """Return -log(E-value), where the E-value is the expected count of such chance segments."""
        return self.decay * segment["sum"] - F.log(self.rate * n_tokens)

    def evidence(self, scan: Column) -> Column:
        """Sum the highest surprise and every other segment's excess over the significance cutoff.

        The result is null for a text without segments.
        """
        cutoff = -math.log(self.significance)
        surprises = F.transform(
            scan.segments, lambda s: self.surprise(s, scan.n_tokens)
        )

        def sum_evidence(surprises: Column) -> Column:
            excess = F.transform(
                surprises, lambda surprise: F.greatest(surprise - cutoff, F.lit(0.0))
            )
            highest = F.array_max(surprises)
            return F.aggregate(
                excess,
                F.when(highest > cutoff, cutoff).otherwise(highest),
                lambda acc, x: acc + x,
            )

        return let(surprises, sum_evidence)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made up of token log-odds, a null model and a decision threshold."""

    odds: TokenOdds
    chance: NullModel
    threshold: float

    def assess(self, text: ColumnOrName) -> Column:
        """Return a full text's toxicity `score` from 0 to 1 and its significant `passages`.

        A score of 0.5 or more is toxic. Each passage has `start` and `end` code point offsets and
        an `e_value`: the expected number of passages at least as toxic in a clean text of the same
        length. A null or empty text, or one without predictive tokens, scores 0. The result
        depends only on the text.
        """

        def build_passage(segment: Column, scan: Column) -> Column:
            e_value = F.exp(-self.chance.surprise(segment, scan.n_tokens))
            return segment.dropFields("sum").withField("e_value", e_value)

        def build_assessment(scan: Column) -> Column:
            score = zero_if_null(
                1 / (1 + F.exp(self.threshold - self.chance.evidence(scan)))
            )
            passages = F.transform(
                scan.segments, lambda segment: build_passage(segment, scan)
            )
            significant = F.filter(
                passages, lambda p: p.e_value <= self.chance.significance
            )
            return F.struct(score.alias("score"), significant.alias("passages"))

        return let(self.odds.scan(text), build_assessment)

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows with toxic `text`, preserving all columns and avoiding a shuffle."""
        score = prevent_pushdown(self.assess("text").score).alias("score")
        scored = docs.select(F.struct("*").alias("doc"), score)
        return scored.where(F.col("score") < 0.5).select("doc.*")
