"""Build a training mix from raw documents: filter, deduplicate, decontaminate, pseudonymise, mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. Extra columns are passed through. See each stage's operator for
how it handles nulls, empty or long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import recipe
from lakeferry.llm.decontamination import drop_contaminated
from lakeferry.llm.mixing import Mixer
from lakeferry.llm.near_duplicates import drop_near_duplicates
from lakeferry.llm.steps import stored
from lakeferry.llm.surrogates import replace_personal_data
from lakeferry.sources.tables import Tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels. Null and empty texts are kept."""
    return recipe.train_toxicity_model(docs, Tables(spark, sf_dir)).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and by five-word shingle similarity (0.8), keeping the first per group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, Tables(spark, sf_dir).read("benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in every row, and update `n_chars` where the text changed."""
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("doc")
    )
    pseudonymised_df = replace_personal_data(nested_df, recipe.get_surrogate_key(spark))
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
            F.col("doc.n_chars")
        )
        doc = doc.withField("n_chars", n_chars)
    return pseudonymised_df.select(doc.alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, one row per sample, with `mix_epoch` and `mix_offset`."""
    mixer = Mixer(docs)
    return mixer.documents(mixer.schedule(recipe.compute_mix_targets(mixer)))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", pseudonymise),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result in the shared directory."""
    docs = Tables(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
