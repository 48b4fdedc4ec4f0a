"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004).

The lexicon contains only terms with a mid-range inverse document frequency (IDF), so stop words,
typos and ids don't affect a fingerprint. A text's sorted distinct lexicon terms are hashed once
for the full lexicon, and once for each of several random subsets of it. An edit only changes the
digests of subsets that contain the edited terms. Subsets vary in size: large ones still match
after a few changed words, and small ones when only part of the text is shared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName, column, let, quoted
from lakeferry.llm.ragged import Ragged, find, mix64
from lakeferry.llm.steps import (
    select_keyed_texts,
    map_chunks,
    stored,
    make_text_udf,
    join_results,
)
from lakeferry.llm.words import tokenize_alphanumeric
from lakeferry.operators.skew import salted_join

# Keep terms with a document frequency between roughly 1 in 22,000 and 1 in 7.
IDF_BAND = (2.0, 10.0)
SUBSET_FRACTIONS = (2 / 3, 1 / 6, 1 / 24, 1 / 96, 1 / 384, 1 / 1536)
# Broadcast lexicons of up to 128 MB. Larger ones fall back to a join.
MAX_BROADCAST_TERMS = 16_000_000
_HASHES_TYPE = "array<bigint>"


def build_idf_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the hashed `term`s whose IDF falls within `idf_band`.

    IDF is ln(documents / documents containing the term), computed over all rows. An upper bound
    of h limits the lexicon to e^h times the mean terms per document, regardless of corpus size.
    """

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, counts = np.unique(
            _distinct_term_hashes(batch["text"]).values, return_counts=True
        )
        return pa.record_batch({"term": terms.view(np.int64), "documents": counts})

    partial_counts = map_chunks(
        docs.select("text"), count_terms, "term bigint, documents bigint"
    )
    idf = F.log(docs.count() / F.sum("documents")).alias("idf")
    return (
        partial_counts.groupBy("term").agg(idf).where(F.col("idf").between(*idf_band))
    )


@dataclass(frozen=True)
class LexiconSubsets:
    """Random lexicon subsets: `draws` samples for each fraction in `shares` (descending order)."""

    draws: int = 16
    shares: tuple[float, ...] = SUBSET_FRACTIONS
    min_terms: int = 5

    def digests(self, texts: pa.Array, lexicon: np.ndarray) -> pa.Array:
        terms = _distinct_term_hashes(texts)
        in_lexicon = find(lexicon, terms.values) >= 0
        below_min_terms = terms.where(in_lexicon).sizes() < self.min_terms
        terms = terms.where(in_lexicon | np.repeat(below_min_terms, terms.sizes()))
        digests = [
            terms.digests(),
            *(subset.digests() for subset in self._drawn_from(terms)),
        ]
        return Ragged.of_rows(np.stack(digests, axis=1)).to_arrow()

    def _drawn_from(self, terms: Ragged) -> Iterator[Ragged]:
        """Yield nested subsets per draw, keeping terms whose seeded hash is below each fraction."""
        for seed in range(1, self.draws + 1):
            subset = terms
            for fraction in self.shares:
                subset = subset.where(
                    mix64(subset.values, seed) < int(fraction * 2**64)
                )
                yield subset


@dataclass(frozen=True)
class IMatch:
    """A fitted model: a materialised `lexicon` and, if it fits, a `broadcast` of sorted terms."""

    lexicon: DataFrame
    broadcast: Broadcast | None
    subsets: LexiconSubsets

    def with_fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace `output_col` with the digests of each row's full `text_col` value.

        The first digest covers the full lexicon and the rest cover its subsets; an empty term set
        hashes to 0. A text with fewer than `min_terms` lexicon terms falls back to all its terms,
        since short texts would otherwise collide. This also handles an empty lexicon fitted on an
        empty table. Null texts and texts without words get all-zero fingerprints.

        Duplicate rows and rows with a duplicate or null `doc_id` are each fingerprinted from their
        own text. Other columns pass through, and empty input gives empty output. The digests are
        the same whether the lexicon is broadcast or joined.
        """
        if self.broadcast is None:
            return self._by_join(docs, text_col, output_col)
        broadcast = self.broadcast
        digest_fn = self.subsets.digests
        digest_udf = make_text_udf(
            lambda texts: digest_fn(texts, broadcast.value), _HASHES_TYPE
        )
        return docs.withColumn(output_col, digest_udf(column(text_col)))

    def _by_join(self, docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Compute fingerprints via a join. A batch only needs the lexicon terms in its texts."""
        packed = docs.select(
            "doc_id", column(text_col).alias("text"), F.struct("*").alias("row")
        )
        terms_udf = make_text_udf(
            lambda texts: _distinct_term_hashes(texts).to_arrow(), _HASHES_TYPE
        )
        terms = stored(
            select_keyed_texts(packed).select(
                "key", F.explode(terms_udf("text")).alias("term")
            )
        )
        in_lexicon = salted_join(terms, self.lexicon, ["term"], "key", "left_semi")
        matched_terms = stored(
            in_lexicon.groupBy("key").agg(F.collect_set("term").alias("known"))
        )

        digest_fn = self.subsets.digests
        digest_udf = make_text_udf(
            lambda texts, hashes: digest_fn(texts, _sorted_terms(hashes.flatten())),
            _HASHES_TYPE,
        )
        row = F.col("doc.row").withField(
            quoted(output_col), digest_udf("doc.text", "known")
        )
        return (
            join_results(packed, matched_terms).select(row.alias("row")).select("row.*")
        )


def fit_imatch(
    docs: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    subsets: LexiconSubsets = LexiconSubsets(),
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> IMatch:
    """Fit the lexicon on the `text` column, counting duplicate rows and ignoring other columns."""
    lexicon = stored(build_idf_lexicon(docs, idf_band).select("term"))
    if lexicon.count() > max_broadcast_terms:
        return IMatch(lexicon, None, subsets)
    terms = _sorted_terms(lexicon.toArrow()["term"])
    return IMatch(lexicon, docs.sparkSession.sparkContext.broadcast(terms), subsets)


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching digests where either is non-zero; 1 for two empty texts."""
    matches = F.zip_with(left, right, lambda a, b: F.when((a != 0) | (b != 0), a == b))
    return let(
        F.array_compact(matches),
        lambda compared: F.coalesce(
            F.try_divide(F.size(F.array_remove(compared, False)), F.size(compared)),
            F.lit(1.0),
        ),
    )


def _distinct_term_hashes(texts: pa.Array) -> Ragged:
    return tokenize_alphanumeric(texts).hashes.distinct()


def _sorted_terms(terms: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.sort(terms.to_numpy().view(np.uint64))
