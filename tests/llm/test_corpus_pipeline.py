"""Test the pipeline on a synthetic corpus containing one test case per stage."""

import corpus_pipeline
from lakeferry.llm.steps import stored
from tests.llm.texts import CLASHING_COLUMNS, random_text, with_clashing_columns
from tests.support import create_df, write_parquet

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, toxic int"
ITEMS = "item_id bigint, text string"
EMAIL_ADDRESS = "made.up@mail.example"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, chance):
    original = random_text(chance, 200)
    item = random_text(chance, 20)
    texts = {
        n: f"{random_text(chance, 30)} {'blarg flark ' * (n < 15)}" for n in range(60)
    }
    texts |= {
        60: original,
        61: original,
        62: f"{original} more",
        63: f"Question: {item}",
    }
    texts |= {
        64: f"Write to {EMAIL_ADDRESS}",
        65: None,
        66: "",
        67: random_text(chance, 150_000),
    }
    rows = [(n, text, None, ("a", "b", None)[n % 3], None) for n, text in texts.items()]
    write_parquet(
        tmp_path / "labels.parquet", LABELS, [(n, int(n < 15)) for n in range(1, 50)]
    )
    write_parquet(tmp_path / "benchmark.parquet", ITEMS, [(1, item)])

    docs = with_clashing_columns(create_df(spark, COLUMNS, [*rows, rows[20]]))
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, str(tmp_path)))
        results[name] = sorted(docs.collect(), key=lambda row: row.doc_id)

    ids = {name: [row.doc_id for row in rows] for name, rows in results.items()}
    assert ids["toxicity"] == sorted([*range(15, 68), 20])
    assert ids["near_dedup"] == [*range(15, 61), *range(63, 68)]
    assert ids["decontamination"] == ids["pii"] == [*range(15, 61), *range(64, 68)]
    (changed_row,) = (
        row for row in results["pii"] if row not in results["decontamination"]
    )
    assert (changed_row.doc_id, changed_row.n_chars) == (64, len(texts[64]))
    assert EMAIL_ADDRESS not in changed_row.text
    assert {row[:-2] for row in results["mixing"]} <= {row[:] for row in results["pii"]}
    assert len(ids["mixing"]) > len(ids["pii"]) and docs.columns[5:-2] == list(
        CLASHING_COLUMNS
    )


def test_empty_inputs_return_empty_mix(spark, tmp_path):
    for name, schema in {
        "documents": COLUMNS,
        "labels": LABELS,
        "benchmark": ITEMS,
    }.items():
        write_parquet(tmp_path / f"{name}.parquet", schema, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
