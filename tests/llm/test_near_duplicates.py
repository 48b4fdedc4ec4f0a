"""Test near-duplicate clustering on synthetic texts against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from lakeferry.llm import near_duplicates as module
from lakeferry.llm.components import connected_components
from lakeferry.llm.minhash import RING_SIZE, CirculantPermutations, MinHash
from lakeferry.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from lakeferry.llm.ragged import Ragged, mix64
from tests.llm.texts import (
    CLASHING_COLUMNS,
    documents,
    random_text,
    replace_words,
    with_clashing_columns,
    random_words,
)
from tests.support import assert_rows, create_df


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(rows, width: int) -> list[tuple]:
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        num_shingles = max(len(words) - width + 1, bool(words))
        return {tuple(words[start : start + width]) for start in range(num_shingles)}

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def test_signature_uses_circular_shifts_of_one_permutation():
    circulant = CirculantPermutations(40, seed=3)
    shingles = mix64(np.arange(3000, dtype=np.uint64))
    first_perm, second_perm = circulant.permutations()
    assert np.array_equal(np.sort(second_perm), np.arange(RING_SIZE))
    positions = first_perm[shingles % np.uint64(RING_SIZE)]
    (signature,) = circulant.signatures(Ragged.of_rows(shingles[None]))
    assert signature.tolist() == [
        np.roll(second_perm, -shift)[positions].min() for shift in range(40)
    ]


def test_signatures_estimate_jaccard_similarity():
    shingles = mix64(np.arange(1500, dtype=np.uint64))
    shingle_sets = Ragged.of_rows(np.stack([shingles[:1000], shingles[500:]]))
    left_signature, right_signature = CirculantPermutations(4000, seed=0).signatures(
        shingle_sets
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(1 / 3, abs=0.03)


@pytest.mark.parametrize(("width", "crowded_bucket"), [(2, 32), (5, 3)])
def test_clusters_match_brute_force(spark, chance, width, crowded_bucket):
    base = random_words(chance, 100)
    boilerplate = random_words(chance, 60)
    chain_words = random_words(chance, 400)
    edit_counts = range(1, 24 // width)
    variants = [
        replace_words(chance, base, chance.sample(range(100), n))
        for n in edit_counts
        for _ in range(12)
    ]
    padded = [
        boilerplate + random_words(chance, chance.randrange(3, 40)) for _ in range(80)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts = [
        *map(" ".join, variants + padded + chain),
        *[" ".join(chain[0]).upper()] * 40,
    ]
    texts += [None, "", " \n", "one", "ONE\t", "one two", "É", "é"]
    chance.shuffle(texts)
    rows = list(enumerate(texts, -5))

    result_df = find_near_duplicates(
        documents(spark, rows), MinHash(width), crowded_bucket
    )
    assert_rows(result_df, cluster_by_brute_force(rows, width))


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark, chance):
    at_threshold = random_words(chance, 101)
    below_threshold = random_words(chance, 101)
    long_text = random_text(chance, 150_000)
    texts = [
        *map(
            " ".join,
            (at_threshold, at_threshold[:81], below_threshold, below_threshold[:80]),
        )
    ]
    texts += [
        long_text,
        f"{long_text} more",
        f"{long_text} {random_text(chance, 50_000)}",
    ]
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), MinHash(2))
    assert_rows(
        result_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4, 4, 6])
    )


def test_large_cluster_and_shared_boilerplate_require_few_comparisons(
    spark, chance, monkeypatch
):
    base = random_words(chance, 100)
    boilerplate = random_words(chance, 100)
    pair_counts = []
    variants = [
        replace_words(chance, base, chance.sample(range(100), 2)) for _ in range(600)
    ]
    non_duplicates = [boilerplate + random_words(chance, 30) for _ in range(600)]
    confirm_pairs = module._confirmed

    def count_and_confirm_pairs(pairs, *args):
        pair_counts.append(pairs.count())
        return confirm_pairs(pairs, *args)

    monkeypatch.setattr(module, "_confirmed", count_and_confirm_pairs)
    docs = documents(spark, enumerate(map(" ".join, variants + non_duplicates)))
    assert find_near_duplicates(docs, MinHash(2)).where("kept").count() == 601
    assert sum(pair_counts) < 5 * 1200


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (4, None),
        (5, None),
        (None, "c"),
        (None, "a b"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    assert_rows(
        deduplicated_df, [(*row, *["mine"] * len(CLASHING_COLUMNS)) for row in rows[2:]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    chain = chance.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 900)), (7, 7)]
    edges += [tuple(chance.sample(range(1000, 1300), 2)) for _ in range(200)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
