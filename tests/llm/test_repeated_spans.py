"""Test repeated span removal on synthetic sentences."""

from pyspark.sql import functions as F

from lakeferry.llm.repeated_spans import SentenceRuns, remove_repeated_spans
from tests.llm.texts import (
    CLASHING_COLUMNS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows


def sentences(rng, *lengths) -> str:
    return " ".join(
        f"{random_text(rng, length)}{rng.choice('.!?')}" for length in lengths
    )


def test_three_sentence_span_removal_matches_sequential_scan(spark, chance):
    sentence_pool = [sentences(chance, chance.randrange(1, 6)) for _ in range(9)]
    texts = [chance.choices(sentence_pool, k=chance.randrange(14)) for _ in range(150)]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        repeated_indices = set()
        for start, span in enumerate(zip(text, text[1:], text[2:])):
            repeated_indices.update(range(start, start + 3) if span in seen else ())
            seen.add(span)
        cleaned_text = " ".join(
            sentence
            for index, sentence in enumerate(text)
            if index not in repeated_indices
        )
        expected.append((doc_id, cleaned_text, len(" ".join(text)) - len(cleaned_text)))

    docs = documents(spark, list(enumerate(map(" ".join, texts)))[::-1])
    assert_rows(remove_repeated_spans(docs, SentenceRuns(min_words=1)), expected)


def test_removes_entire_repeated_passages_and_keeps_short_phrases(spark, chance):
    passage = sentences(chance, 2, 25, 9, 14, 1, 2)
    long_sentence = sentences(chance, 55)
    phrase = "Oh. No. Why?"
    chinese = "".join(f"{random_text(chance, 8)}。" for _ in range(3))
    cases = [
        (f"{passage}\n{long_sentence} {phrase} {chinese}",) * 2,
        (f"Before. {passage} After.", "Before. After."),
        (f'He said: "Before." {passage}\nLater.', 'He said: "Before."\nLater.'),
        (f"Title\n{passage.replace(' ', '  ').replace('g', 'G')}", "Title"),
        (f"{long_sentence} Rest 😀 ", "Rest 😀 "),
        (f"前。{chinese}后。", "前。后。"),
        (f" {phrase}\n",) * 2,
        *[(passage, "")] * 300,
    ]
    result_df = remove_repeated_spans(
        documents(spark, enumerate(text for text, _ in cases))
    )
    assert_rows(
        result_df.drop("removed_chars"), enumerate(expected for _, expected in cases)
    )


def test_detects_repeated_passage_at_any_offset_in_unpunctuated_text(spark, chance):
    passages = [random_text(chance, 50) for _ in range(40)]
    contexts = [
        [random_text(chance, chance.randrange(1, 60)) for _ in range(2)]
        for _ in range(120)
    ]
    texts = [
        f"{prefix} {passages[n % 40]} {suffix}"
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    result_df = remove_repeated_spans(documents(spark, enumerate(texts)))
    cleaned_texts = [row.text for row in sorted(result_df.collect())]

    assert cleaned_texts[:40] == texts[:40]
    for cleaned_text, (prefix, suffix) in zip(cleaned_texts[40:], contexts[40:]):
        assert cleaned_text.startswith(prefix) and cleaned_text.endswith(suffix)
        assert (
            len(cleaned_text[len(prefix) : -len(suffix)].split())
            < 2 * SentenceRuns().phrase_words
        )


def test_keeps_short_repeated_span_within_long_sentences(spark, chance):
    shared_span = random_text(chance, 29)
    rows = [
        (n, f"{random_text(chance, n)} {shared_span} {random_text(chance, 20)}.")
        for n in range(1, 30)
    ]
    assert_rows(
        remove_repeated_spans(documents(spark, rows)).drop("removed_chars"), rows
    )


def test_edge_case_rows_preserve_other_columns(spark, chance):
    passage = sentences(chance, 9, 9, 9)
    long_text = sentences(chance, *[10] * 20_000)
    cases = [
        (1, f"{passage} {long_text} {passage}", f"{passage} {long_text}"),
        (1, passage, passage),
        (1, passage, passage),
        (None, passage, ""),
        (2, passage, ""),
        (2, "Other text.", "Other text."),
        (3, None, None),
        (4, "", ""),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    result_df = remove_repeated_spans(
        docs.withColumn("removed_chars", F.lit("replaced"))
    )
    passthrough_values = ["mine"] * len(CLASHING_COLUMNS)
    assert_rows(
        result_df,
        [
            (n, new, *passthrough_values, len(old or "") - len(new or ""))
            for n, old, new in cases
        ],
    )


def test_handles_empty_input_and_whitespace_only_text(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    assert_rows(remove_repeated_spans(documents(spark, [(1, " ")])), [(1, " ", 0)])
