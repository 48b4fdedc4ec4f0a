"""Test I-Match fingerprinting on synthetic texts."""

import math
from collections import Counter
from itertools import combinations

from lakeferry.llm.fingerprints import (
    fit_imatch,
    build_idf_lexicon,
    fingerprint_similarity,
)
from tests.llm.texts import documents, random_text, with_clashing_columns, random_words
from tests.support import assert_rows, create_df

BAND = (1.0, 3.5)


def compute_similarities(spark, imatch, pairs) -> list[float]:
    df = create_df(
        spark, "doc_id int, a string, b string", [(n, *p) for n, p in enumerate(pairs)]
    )
    df = imatch.with_fingerprint(imatch.with_fingerprint(df, "a", "of_a"), "b", "of_b")
    return [
        value
        for _, value in sorted(
            df.select("doc_id", fingerprint_similarity("of_a", "of_b")).collect()
        )
    ]


def test_primary_digests_match_when_terms_in_idf_band_match(spark, chance):
    vocabulary = random_words(chance, 300)
    texts = [chance.sample(vocabulary, 30) for _ in range(40)]
    texts += [[*reversed(text), text[0], random_text(chance, 1)] for text in texts[:20]]
    texts = [["the", *text] for text in texts]
    docs = with_clashing_columns(documents(spark, enumerate(map(", ".join, texts))))

    doc_frequencies = Counter(term for text in texts for term in set(text))
    lexicon = {
        term
        for term, n in doc_frequencies.items()
        if BAND[0] <= math.log(60 / n) <= BAND[1]
    }
    assert build_idf_lexicon(docs, BAND).count() == len(lexicon)

    fingerprinted_df = fit_imatch(docs, BAND).with_fingerprint(docs)
    digests = dict(fingerprinted_df.selectExpr("doc_id", "fingerprint[0]").collect())
    for left_id, right_id in combinations(digests, 2):
        same_terms = lexicon & set(texts[left_id]) == lexicon & set(texts[right_id])
        assert (
            (digests[left_id] == digests[right_id])
            == same_terms
            == (right_id == left_id + 40)
        )


def test_similarity_decreases_as_more_terms_change(spark, chance):
    texts = [random_words(chance, 200) for _ in range(21)]
    imatch = fit_imatch(documents(spark, enumerate(map(" ".join, texts))))

    def compute_mean_similarity(num_changed):
        pairs = [
            (text, texts[0][:num_changed] + text[num_changed:]) for text in texts[1:]
        ]
        return sum(
            compute_similarities(spark, imatch, [map(" ".join, pair) for pair in pairs])
        ) / len(pairs)

    identical, one_changed, half_changed, unrelated = map(
        compute_mean_similarity, (0, 1, 100, 200)
    )
    assert (
        identical == 1
        and 1 > one_changed > 0.6
        and 0.2 > half_changed > 0.02
        and unrelated == 0
    )


def test_edge_case_texts_with_empty_lexicon(spark, chance):
    long_text = random_text(chance, 200_000)
    pairs = [
        (None, ""),
        ("", "?!"),
        ("Short one", "one, short"),
        ("a", "b"),
        ("a", None),
    ]
    imatch = fit_imatch(documents(spark, []))
    *short_scores, long_score = compute_similarities(
        spark, imatch, [*pairs, (long_text, f"{long_text} end")]
    )
    assert short_scores == [1, 1, 1, 0, 0] and 0.5 < long_score < 1


def test_null_and_duplicate_rows_count_as_documents(spark):
    docs = documents(spark, [(1, "twice"), (1, "twice"), (None, "once"), (2, None)])
    idf_values = sorted(row.idf for row in build_idf_lexicon(docs, (0, 9)).collect())
    assert [round(math.exp(idf)) for idf in idf_values] == [2, 4]


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(spark, chance):
    vocabulary = random_words(chance, 300)
    texts = [
        " ".join(chance.sample(vocabulary, chance.randrange(40))) for _ in range(60)
    ]
    edge_cases = [
        (1, texts[1]),
        (1, texts[2]),
        (None, texts[3]),
        (70, None),
        (71, random_text(chance, 20_000)),
    ]
    docs = with_clashing_columns(documents(spark, [*enumerate(texts), *edge_cases]))
    docs = docs.selectExpr("*", "'replaced' AS fingerprint", "1 AS known", "2 AS row")

    join_model = fit_imatch(docs, BAND, max_broadcast_terms=10)
    broadcast_model = fit_imatch(docs, BAND)
    assert join_model.broadcast is None and broadcast_model.broadcast is not None
    assert_rows(
        join_model.with_fingerprint(docs),
        broadcast_model.with_fingerprint(docs).collect(),
    )
    assert join_model.with_fingerprint(docs.limit(0)).collect() == []
