"""Test the training-data queries on the `--tables` dataset against SQL or Python references."""

import re
from collections import Counter
from html import unescape

import pytest

from lakeferry.llm import expected, queries
from tests.support import assert_matches_sql, assert_rows, run_sql


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        run_sql(tables, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1")[
            1
        ]
    )


def test_near_duplicate_groups(spark, tables):
    groups = queries.near_duplicate_groups(spark, tables)
    assert_matches_sql(groups, tables, expected.NEAR_DUPLICATE_GROUPS_SQL)


def test_page_articles(spark, tables):
    def extract_article(html):
        article_match = re.search("<article>(.*)</article>", html or "", re.DOTALL)
        blocks = re.split("</?(?:p|h1)>", article_match[1] if article_match else "")
        paragraphs = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        )
        return "\n\n".join(filter(None, paragraphs))

    _, pages = run_sql(tables, "SELECT page_id, url, html FROM pages")
    articles = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert_rows(queries.page_articles(spark, tables), articles)


def test_source_mixture(spark, tables):
    mixture = queries.source_mixture(spark, tables)
    targets = mixture.select("doc_id", "size", "source_size", "target")
    assert_matches_sql(targets, tables, expected.SOURCE_TARGETS_SQL)
    rows, sampled_sizes = mixture.collect(), Counter()
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source, row.target] += row.taken
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(num_words - target) <= max_doc_size
        for (_, target), num_words in sampled_sizes.items()
    )


def test_toxicity_scores_on_held_out_labels(spark, tables, texts):
    labels = dict(
        run_sql(tables, "SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL")[1]
    )
    rows = queries.toxicity_scores(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        is_correct = [
            row.predicted == label for row in eval_rows if labels[row.doc_id] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_secret_findings(spark, tables):
    counts = queries.secret_findings(spark, tables).drop("base_sha256", "spans")
    assert_matches_sql(counts, tables, expected.SECRET_COUNTS_SQL)


def test_texts_without_repeats(spark, tables, texts):
    seen = set()
    rows = sorted(queries.texts_without_repeats(spark, tables).collect())
    first_id_by_text = {text: doc_id for doc_id, text in reversed(texts.items())}
    assert [row.doc_id for row in rows] == list(texts)
    for row in rows:
        words = texts[row.doc_id].lower().split()
        ngram_hashes = [
            hash(tuple(words[start : start + 20])) for start in range(len(words) - 19)
        ]
        if seen.isdisjoint(ngram_hashes) and len(set(ngram_hashes)) == len(
            ngram_hashes
        ):
            assert (row.text or "") == texts[row.doc_id]
        if first_id_by_text[texts[row.doc_id]] < row.doc_id and len(words) >= 30:
            assert row.text == ""
        seen.update(ngram_hashes)


def test_benchmark_contamination(spark, tables, texts):
    def get_ngrams(text, length):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[start:] for start in range(length))))

    _, items = run_sql(tables, "SELECT text FROM benchmark")
    item_12grams, item_3grams = (
        {ngram for (item,) in items for ngram in get_ngrams(item, n)} for n in (12, 3)
    )
    flags = {
        row[0]: row[1]
        for row in queries.benchmark_contamination(spark, tables).collect()
    }
    assert flags.keys() == texts.keys() and 0 < sum(flags.values()) < len(flags) / 10
    for doc_id, text in texts.items():
        assert (
            bool(get_ngrams(text, 12) & item_12grams)
            <= flags[doc_id]
            <= bool(get_ngrams(text, 3) & item_3grams)
        )


def test_texts_with_surrogates(spark, tables, texts):
    pii_pattern = re.compile(r"[\w.]+@[\w.]+\w|(?:\d+\.){3}\d+|\b\d{16}\b|\d{3}-\d{4}")
    rows = queries.texts_with_surrogates(spark, tables).collect()
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for row in rows:
        original, masked = texts[row.doc_id], row.text or ""
        assert len(masked) == len(original) and (masked != original) == bool(
            pii_pattern.search(original)
        )
        assert not any(value in masked for value in pii_pattern.findall(original))
