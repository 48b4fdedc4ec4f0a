"""Deduplicate passages at sentence level, keeping the first occurrence of each.

Every run of several consecutive sentences is hashed, and runs are grouped by hash across the
corpus. A sentence is removed if any run containing it occurred before: in a document with a smaller
id, or earlier in the same document. Runs are compared by 64-bit hashes of their words, ignoring
whitespace and ASCII case. Only hashes and offsets are aggregated. The texts are shuffled once, to
join them with the spans to remove.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName, zero_if_null
from lakeferry.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    positions_in_lists,
    prefix_sums,
    build_struct_lists,
)
from lakeferry.llm.steps import select_keyed_texts, stored, make_text_udf, join_results
from lakeferry.llm.words import Words, tokenize_whitespace
from lakeferry.operators.skew import salted_join

_STOPS, _CLOSERS = list(b".!?"), list(b"\"')]")
# CJK terminators need no trailing space. Each is three bytes, like its replacement, so byte
# offsets are preserved.
_WIDE_STOPS, _SPACED_STOP = "[。！？]", ".  "
_RUNS_TYPE = "array<struct<run: bigint, start: int, end: int, seen_in_text: boolean>>"


@dataclass(frozen=True)
class SentenceRuns:
    """Length thresholds that a run of sentences must meet to be deduplicated.

    A run needs `sentences` sentences and `min_words` words, which excludes stock phrases and chance
    matches of very short sentences. A run of `long_words` words qualifies with fewer sentences.
    A sentence ends at a line break, or at a word ending in terminal punctuation.

    A sentence longer than `long_words` words, as in unpunctuated text, could contain an entire
    duplicate passage. It is split into phrases of at most about `phrase_words` words, and runs may
    also start and end at those boundaries. Boundaries depend only on nearby words, so a passage is
    split the same way in any context.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    phrase_words: int = 10

    def of(self, text: ColumnOrName) -> Column:
        """Return the shortest qualifying runs that start or end at each sentence.

        Each run has a hash and `start` and `end` byte offsets. Together they cover every sentence
        of any duplicate passage that meets the length thresholds.
        """
        return make_text_udf(self._hash_runs, _RUNS_TYPE)(text)

    def _hash_runs(self, texts: pa.Array) -> pa.Array:
        words = tokenize_whitespace(
            pc.replace_substring_regex(texts, _WIDE_STOPS, _SPACED_STOP)
        )
        starts_sentence = _sentence_starts(words)
        offsets = np.flatnonzero(
            starts_sentence | self._phrase_starts(words, starts_sentence)
        )
        sentence_hashes = _ordered_hashes(words.hashes.values, np.diff(offsets))
        text_ids = np.searchsorted(words.hashes.offsets, offsets[:-1], "right") - 1

        starts, ends = self._shortest_runs(offsets, starts_sentence[offsets])
        in_same_text = text_ids[starts] == text_ids[ends - 1]
        starts = starts[in_same_text]
        ends = ends[in_same_text]
        sizes, text_ids = ends - starts, text_ids[starts]
        run_hashes = _ordered_hashes(
            sentence_hashes[np.repeat(starts, sizes) + positions_in_lists(sizes)], sizes
        )

        seen_in_text = np.ones(len(run_hashes), bool)
        seen_in_text[
            np.unique(
                run_hashes + mix64(text_ids.astype(np.uint64)), return_index=True
            )[1]
        ] = False
        next_word_starts = np.append(words.starts, len(words.data))[offsets[ends]]
        text_starts = words.bounds[text_ids]
        return build_struct_lists(
            text_ids,
            len(texts),
            run=run_hashes.view(np.int64),
            start=(words.starts[offsets[starts]] - text_starts).astype(np.int32),
            end=(
                np.minimum(next_word_starts, words.bounds[text_ids + 1]) - text_starts
            ).astype(np.int32),
            seen_in_text=seen_in_text,
        )

    def _phrase_starts(self, words: Words, starts_sentence: np.ndarray) -> np.ndarray:
        """In long sentences, mark the minimum-hash word in each window of `phrase_words` words."""
        sizes = np.diff(np.flatnonzero(starts_sentence))
        width = self.phrase_words
        candidates = np.flatnonzero(np.repeat(sizes > self.long_words, sizes))
        starts_phrase = np.zeros_like(starts_sentence)
        if len(candidates) >= width:
            min_positions = sliding_window_view(
                words.hashes.values[candidates], width
            ).argmin(axis=1)
            sentence_ids = np.cumsum(starts_sentence[candidates])
            windows = np.flatnonzero(
                sentence_ids[: len(min_positions)] == sentence_ids[width - 1 :]
            )
            starts_phrase[candidates[windows + min_positions[windows]]] = True
        return starts_phrase

    def _shortest_runs(
        self, offsets: np.ndarray, starts_sentence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct runs as start and end indices into `offsets`."""
        boundaries = np.arange(len(offsets))

        def find_run_ends(
            offsets: np.ndarray, starts_sentence: np.ndarray
        ) -> np.ndarray:
            sentence_ids = np.cumsum(starts_sentence)
            min_sentences_end = np.searchsorted(
                sentence_ids, sentence_ids + self.sentences
            )
            min_words_end = np.searchsorted(offsets, offsets + self.min_words)
            long_words_end = np.searchsorted(offsets, offsets + self.long_words)
            return np.minimum(
                np.maximum(min_sentences_end, min_words_end), long_words_end
            )

        forward = find_run_ends(offsets, starts_sentence)
        backward = (
            boundaries[-1] - find_run_ends(-offsets[::-1], starts_sentence[::-1])[::-1]
        )
        starts = np.concatenate([boundaries, backward])
        ends = np.concatenate([forward, boundaries])
        is_valid = (starts >= 0) & (ends <= boundaries[-1]) & (starts < ends)
        encoded_runs = np.sort(starts[is_valid] * len(boundaries) + ends[is_valid])
        return np.divmod(
            encoded_runs[np.diff(encoded_runs, prepend=-1) > 0], len(boundaries)
        )


def remove_repeated_spans(
    docs: DataFrame, runs: SentenceRuns = SentenceRuns()
) -> DataFrame:
    """Remove duplicate spans from each row's `text`, and add or replace `removed_chars`.

    A sentence is removed with its trailing whitespace, but a line break is kept if it separates
    the remaining text. Everything else is preserved byte for byte, in texts of any length. Null
    stays null, and a fully duplicated text becomes empty. Rows that share a `doc_id` aren't
    deduplicated against each other, and rows with a null id are ordered last. Other columns pass
    through, and an empty table stays empty.
    """
    spans = stored(select_keyed_texts(docs).select("key", F.inline(runs.of("text"))))
    first_occurrences = (
        spans.groupBy("run")
        .agg(F.min("key.doc_id").alias("first_doc"), F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    is_duplicate = F.col("seen_in_text") | ~F.col("first_doc").eqNullSafe(
        F.col("key.doc_id")
    )
    duplicate_spans = (
        salted_join(spans, first_occurrences, ["run"], "key")
        .where(is_duplicate)
        .groupBy("key")
        .agg(F.collect_list(F.array("start", "end")).alias("cuts"))
    )
    # Only send texts with spans to remove to the Python UDF.
    text = F.col("doc.text")
    has_duplicates = F.isnotnull("cuts")
    edited_text = make_text_udf(_remove_spans_batch, "string")(
        F.when(has_duplicates, text), F.col("cuts")
    )
    deduped_text = F.when(has_duplicates, edited_text).otherwise(text)
    deduped_docs = join_results(docs, stored(duplicate_spans)).withColumn(
        "rest", deduped_text
    )
    removed_chars = zero_if_null(F.length(text) - F.length("rest")).cast("bigint")
    doc = (
        F.col("doc")
        .withField("text", F.col("rest"))
        .withField("removed_chars", removed_chars)
    )
    return deduped_docs.select(doc.alias("doc")).select("doc.*")


def _sentence_starts(words: Words) -> np.ndarray:
    """Return a mask of the words that start a sentence, plus a trailing True sentinel."""
    last_byte, prev_byte = (
        words.data[np.maximum(words.ends - offset, words.starts)] for offset in (1, 2)
    )
    starts_sentence = np.zeros(len(words.starts) + 1, bool)
    starts_sentence[1:] = np.isin(
        np.where(np.isin(last_byte, _CLOSERS), prev_byte, last_byte), _STOPS
    )
    starts_sentence[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    starts_sentence[words.hashes.offsets] = True
    return starts_sentence


def _ordered_hashes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each consecutive list of values."""
    return Ragged(
        values + positions_in_lists(sizes).astype(np.uint64) * GOLDEN_GAMMA,
        prefix_sums(sizes),
    ).digests()


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(map(_remove_spans, encoded, cuts.to_pylist()), pa.string())


def _remove_spans(text: bytes, cuts: list[list[int]] | None) -> bytes:
    parts, cut_start, position = [], 0, 0
    for start, end in [*sorted(cuts or []), (len(text), len(text))]:
        if start > position:
            if (
                parts
                and text.find(b"\n", cut_start, position) >= 0
                and not parts[-1].endswith(b"\n")
            ):
                parts[-1] = parts[-1].rstrip(b" ") + b"\n"
            parts.append(text[position:start])
            cut_start = start
        position = max(position, end)
    result = b"".join(parts)
    return result.rstrip() if cut_start < len(text) else result
