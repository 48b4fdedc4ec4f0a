"""Tests for vectorised tokenization and hashing against a pure Python reference."""

import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.words import tokenize_alphanumeric, tokenize_whitespace

TEXTS = st.lists(
    st.text("abAB9 \t\n\0.-éЖ—́\xa0漢か😀", max_size=40), min_size=1, max_size=6
)
hypothesis_settings = settings(database=None, deadline=None)


def assert_hashes_match_items(hash_lists, expected):
    """Assert that list lengths match and hashes are equal if and only if their items are equal."""
    assert hash_lists.sizes().tolist() == list(map(len, expected))
    items = [item for doc_items in expected for item in doc_items]
    hashes = hash_lists.values.tolist()
    assert len(set(items)) == len(set(hashes)) == len(set(zip(items, hashes)))


@hypothesis_settings
@given(TEXTS)
def test_tokenize_whitespace(texts):
    tokens = tokenize_whitespace(pa.array(["not in the slice", *texts])[1:])
    assert_hashes_match_items(
        tokens.hashes, [text.encode().lower().split() for text in texts]
    )


@hypothesis_settings
@given(TEXTS)
def test_tokenize_alphanumeric_hashes_and_offsets(texts):
    lowered = pc.utf8_lower(pa.array(texts)).to_pylist()
    matches = [
        list(regex.finditer(r"[漢か]|(?:(?![漢か])[\pL\pM\pN])+", text))
        for text in lowered
    ]
    tokens = tokenize_alphanumeric(pa.array(texts))
    assert_hashes_match_items(
        tokens.hashes, [[match[0] for match in doc_matches] for doc_matches in matches]
    )
    starts = tokens.code_points(tokens.starts, tokens.hashes.owners())
    assert starts.tolist() == [
        match.start() for doc_matches in matches for match in doc_matches
    ]


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
def test_distinct_shingles(texts, width):
    def build_shingles(text):
        words = text.encode().lower().split()
        count = max(len(words) - width + 1, bool(words))
        return [tuple(words[start : start + width]) for start in range(count)]

    shingle_hashes = tokenize_whitespace(pa.array(texts)).hashes.shingles(width)
    assert_hashes_match_items(shingle_hashes, list(map(build_shingles, texts)))
    assert shingle_hashes.distinct().sizes().tolist() == [
        len(set(build_shingles(text))) for text in texts
    ]


def test_long_word_hash_depends_on_every_byte():
    long_words = ["a" * i + "b" + "a" * (300 - i) for i in range(300)]
    assert len(
        set(tokenize_whitespace(pa.array([" ".join(long_words)])).hashes.values)
    ) == len(long_words)
