"""Test source mixing on synthetic documents against a sequential weighted fair queue."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeferry.llm.mixing import Mixer, assign_round_robin_weights
from tests.llm.texts import (
    CLASHING_COLUMNS,
    get_physical_plan,
    has_python_operator,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df

pytestmark = pytest.mark.usefixtures("native_steps")

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = create_df(
        spark, "source string", [(None,), ("é",), ("a",), ("B",), ("",)]
    )
    expected = [("", 5.0), ("B", 2.0), ("a", 1.0), ("é", 5.0), (None, 2.0)]
    assert_rows(assign_round_robin_weights(sources, (5, 2, 1)), expected)


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(16, [10, 4, 2, 0]), (400, [20, 200, 180, 0]), (9999, [20, 200, 600, 0])],
)
def test_redistributes_shortfall_to_other_sources(spark, budget, targets):
    sizes = {"a": 10, "b": 100, None: 300, "unweighted": 50}
    rows = [
        (doc_id, "x " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    weights = create_df(
        spark, WEIGHTS_SCHEMA, [("a", 5.0), ("b", 2.0), (None, 1.0), ("absent", 9.0)]
    )
    result_df = Mixer(create_df(spark, SOURCED_DOCS_SCHEMA, rows)).targets(
        weights, budget
    )
    assert_rows(result_df.select("source", "target"), zip(sizes, map(float, targets)))


def test_schedule_matches_weighted_fair_queue(spark, chance):
    sources = chance.choices(["hot", "b", None], [6, 3, 1], k=900)
    rows = [
        (n, "x " * chance.randrange(1, 30), source) for n, source in enumerate(sources)
    ]
    mixer = Mixer(create_df(spark, SOURCED_DOCS_SCHEMA, rows))
    targets = mixer.targets(
        assign_round_robin_weights(mixer.sources, (1, 2, 5)), 1.5 * mixer.total_size
    )
    target_by_source = dict(targets.select("source", "target").collect())

    doc_epochs_df = mixer.sizes.withColumn("epoch", F.explode(F.lit([0, 1])))
    hashed_df = doc_epochs_df.select(
        "epoch", F.xxhash64(F.lit(4), "epoch", "key"), "key.doc_id", "size"
    )
    cumulative_sizes, queue = Counter(), []
    for epoch, sort_hash, doc_id, size in sorted(hashed_df.collect()):
        cumulative_sizes[source := sources[doc_id]] += size
        queue.append(
            (
                cumulative_sizes[source] / target_by_source[source],
                sort_hash,
                doc_id,
                epoch,
                size,
            )
        )
    offset, sampled_sizes, expected = 0, Counter(), []
    for _, _, doc_id, epoch, size in sorted(queue):
        if offset + size / 2 <= 1.5 * mixer.total_size:
            expected.append((doc_id, epoch, offset))
            sampled_sizes[sources[doc_id]] += size
        offset += size

    assert_rows(
        mixer.schedule(targets, seed=4).select("key.doc_id", "epoch", "offset"),
        expected,
    )
    assert sampled_sizes == pytest.approx(target_by_source, abs=60)


def test_edge_case_documents_follow_mix_order_and_preserve_columns(spark):
    included_rows = [(1, "a b", "s"), (None, "c", None), (2, "long " * 300_000, "s")]
    rows = [*included_rows, included_rows[0], (3, None, "s"), (4, " \n", "wordless")]
    mixer = Mixer(with_clashing_columns(create_df(spark, SOURCED_DOCS_SCHEMA, rows)))
    targets = mixer.targets(
        assign_round_robin_weights(mixer.sources, [1]), 2 * mixer.total_size
    )
    mix = mixer.documents(mixer.schedule(targets))

    assert not has_python_operator(mix)
    # Expect one shuffle for each side of the join and one for the sort.
    assert get_physical_plan(mix).count("Exchange") == 3
    expected = [
        (*row, *["mine"] * len(CLASHING_COLUMNS), epoch)
        for row in included_rows
        for epoch in (0, 1)
    ]
    assert_rows(mix.drop("mix_offset"), expected)
    offset = 0
    for row in mix.collect():
        assert row.mix_offset == offset
        offset += len(row.text.split())


def test_empty_input_returns_empty_mix(spark):
    mixer = Mixer(create_df(spark, SOURCED_DOCS_SCHEMA, []))
    targets = mixer.targets(assign_round_robin_weights(mixer.sources, [1]), 0)
    assert mixer.documents(mixer.schedule(targets)).collect() == []
