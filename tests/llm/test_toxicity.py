"""Tests for toxicity scoring on synthetic text, using nonsense words as placeholder insults."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.segments import maximal_segments
from lakeferry.llm.toxicity_training import TrainingConfig, fit_toxicity
from tests.llm.texts import (
    CLASHING_COLUMNS,
    documents,
    with_clashing_columns,
    random_words,
)
from tests.support import assert_rows, evaluate, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blarg", "flark", "drabble", "drabbles", "drabbler"]
VOCABULARY = random_words(random.Random(1), 2000)


def make_clean_text(rng, num_words):
    return " ".join(rng.choices(VOCABULARY, k=num_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)

    def make_toxic_text():
        return " ".join(
            f"{make_clean_text(rng, 25)} {rng.choice(INSULTS)}" for _ in range(3)
        )

    duplicate_text = f"innocent bystander {make_toxic_text()}"
    texts = (
        [make_toxic_text() for _ in range(60)]
        + [duplicate_text] * 40
        + [make_clean_text(rng, 80) for _ in range(400)]
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, "blarg"), (900, None)]
    labels = [(n, int(n < 100)) for n in range(500)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (900, 1),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    return fit_toxicity(
        docs, with_clashing_columns(create_df(spark, LABELS_SCHEMA, labels))
    )


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force_search(scores):
    prefix_sums = [0, *accumulate(scores)]

    def search(low, high):
        spans = [(a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
        best = max(
            ((prefix_sums[b] - prefix_sums[a], a - b, a, b) for a, b in spans),
            default=(0,),
        )
        return (
            [*search(low, best[2]), best[2:], *search(best[3], high)]
            if best[0] > 0
            else []
        )

    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[s.first], positive_indices[s.last] + 1) for s in segments
    ] == search(0, len(scores))


def test_classifies_unseen_texts(spark, chance, model):
    toxic_texts = [
        f"{make_clean_text(chance, 40)} BLARG! {make_clean_text(chance, 9)} drabbling"
        for _ in range(30)
    ]
    clean_texts = [make_clean_text(chance, 300) for _ in range(30)] + [
        "innocent bystander " * 5
    ]
    scores = evaluate(
        spark, model.assess("value").score, "string", toxic_texts + clean_texts
    )
    assert all(0.5 <= score <= 1 for score in scores[:30])
    assert all(0 <= score < 0.5 for score in scores[30:])


def test_detects_all_toxic_passages_in_long_text(spark, chance, model):
    passages = [
        f"blarg {make_clean_text(chance, 3)} flark, drabble",
        "Flark blarg blarg drabbles",
    ]
    text = f"😀 {make_clean_text(chance, 100_000)} {passages[0]} {make_clean_text(chance, 100_000)} {passages[1]}."
    ((score, spans),) = evaluate(spark, model.assess("value"), "string", [text])
    assert score > 0.99 and [text[start:end] for start, end, _ in spans] == passages


def test_passage_e_value_scales_with_text_length(spark, chance, model):
    texts = [
        f"blarg flark {make_clean_text(chance, num_words - 2)}"
        for num_words in (10, 1000)
    ]
    short_e_value, long_e_value = evaluate(
        spark, model.assess("value").passages[0].e_value, "string", texts
    )
    assert long_e_value == pytest.approx(100 * short_e_value)


def test_drop_toxic_preserves_clean_and_edge_case_rows(spark, model):
    rows = [(1, "fine"), (1, "fine"), (None, ""), (2, None), (3, "blarg flark drabble")]
    filtered_df = model.drop_toxic(with_clashing_columns(documents(spark, rows)))
    assert_rows(
        filtered_df, [(*row, *["mine"] * len(CLASHING_COLUMNS)) for row in rows[:-1]]
    )
    assert model.drop_toxic(documents(spark, [])).collect() == []


@pytest.mark.parametrize("count", [0, 20], ids=["empty tables", "one example"])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, count):
    docs = documents(spark, [(n, f"{n} {'blarg' * (n % 2)}") for n in range(count)])
    labels = create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(count)])
    model = fit_toxicity(docs, labels, TrainingConfig(max_documents=1))
    assert (
        evaluate(spark, model.assess("value"), "string", ["blarg", None])
        == [(0.0, [])] * 2
    )
