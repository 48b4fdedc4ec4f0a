"""Test overlap detection between synthetic benchmark items and documents."""

from itertools import combinations, product

from lakeferry.llm.decontamination import (
    MASKS,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.llm.texts import (
    CLASHING_COLUMNS,
    documents,
    random_text,
    replace_words,
    with_clashing_columns,
    random_words,
)
from tests.support import assert_rows, create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def count_max_window_matches(doc_words: list[str], item_words: list[str]) -> int:
    """Return the maximum number of matching words in a 16-word window across all alignments."""
    matches = {
        (i, j)
        for i, word in enumerate(doc_words)
        for j, other in enumerate(item_words)
        if word == other
    }
    return max(
        (sum((i + n, j + n) in matches for n in range(16)) for i, j in matches),
        default=0,
    )


def test_masks_tolerate_any_four_substitutions_per_window():
    shifted_masks = [
        {shift + position for position, bit in enumerate(mask) if bit == "1"}
        for mask in MASKS
        for shift in range(17 - len(mask))
    ]
    for substituted in combinations(range(16), 4):
        assert any(positions.isdisjoint(substituted) for positions in shifted_masks)


def test_overlaps_match_brute_force_alignment(spark, chance):
    items = [random_words(chance, 40) for _ in range(6)]
    texts = []
    for _ in range(300):
        excerpt = chance.choice(items)[chance.randrange(20) :][
            : chance.randrange(8, 30)
        ]
        edited = replace_words(
            chance, excerpt, chance.sample(range(len(excerpt)), chance.randrange(8))
        )
        prefix, suffix = (random_words(chance, chance.randrange(4)) for _ in range(2))
        texts.append(prefix + edited + suffix)
    expected = [
        (doc_id, item_id, matches)
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
        if (matches := count_max_window_matches(text, item)) >= 12
    ]
    assert 100 < len(expected) < 250

    docs = documents(spark, enumerate(map(" ".join, texts)))
    overlaps_df = find_benchmark_overlaps(
        docs, create_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    )
    assert_rows(overlaps_df.select("doc_id", "item_id", "matches"), expected)


def test_drops_only_contaminated_rows(spark, chance):
    item = random_words(chance, 30)
    long_text = random_text(chance, 200_000)
    short_item = "what is the capital of that land"
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, short_item),
        (2, None),
        (3, "too short"),
    ]
    contaminated = [
        (1, ",\n".join(item).upper()),
        (2, " ".join(replace_words(chance, item, range(0, 30, 4)))),
        (3, f"{long_text} {' '.join(item)}"),
        (None, f"Tell me: {short_item}?"),
    ]
    clean = [
        (1, "too short"),
        (4, " ".join(item[:11])),
        (5, " ".join(item[11:22])),
        (6, None),
    ]
    clean += [
        (7, " ".join(reversed(item))),
        (None, ""),
        (8, long_text),
        *[(9, short_item[:-5])] * 2,
    ]
    docs = with_clashing_columns(documents(spark, contaminated + clean))
    result_df = drop_contaminated(
        docs, with_clashing_columns(create_df(spark, ITEMS_SCHEMA, items))
    )
    assert_rows(result_df, [(*row, *["mine"] * len(CLASHING_COLUMNS)) for row in clean])


def test_handles_empty_documents_or_benchmark(spark, chance):
    rows = [(1, random_text(chance, 20))]
    assert_rows(
        drop_contaminated(documents(spark, rows), create_df(spark, ITEMS_SCHEMA, [])),
        rows,
    )
    assert (
        find_benchmark_overlaps(
            documents(spark, []), create_df(spark, ITEMS_SCHEMA, rows)
        ).collect()
        == []
    )
