"""Table-level queries. Each takes (spark, data_dir) and returns one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.columns import prevent_pushdown, zero_if_null
from lakeferry.llm import recipe
from lakeferry.llm.credentials import DETECTORS, find_credentials
from lakeferry.llm.decontamination import find_benchmark_overlaps
from lakeferry.llm.main_text import extract_main_text
from lakeferry.llm.minhash import MinHash
from lakeferry.llm.mixing import Mixer
from lakeferry.llm.near_duplicates import find_near_duplicates
from lakeferry.llm.repeated_spans import remove_repeated_spans
from lakeferry.llm.surrogates import replace_personal_data
from lakeferry.operators.skew import salted_join
from lakeferry.sources.tables import Tables

BASE_SECRET_KINDS = ("assign", "access", "hex")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    return find_near_duplicates(
        Tables(spark, data_dir).read("documents"), MinHash(shingle_words=2)
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = Tables(spark, data_dir).read("pages")
    articles = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    mixer = Mixer(Tables(spark, data_dir).read("documents"))
    targets = recipe.compute_mix_targets(mixer)
    schedule_by_doc = mixer.schedule(targets).groupBy("key", "queue")
    sampled = schedule_by_doc.agg(
        F.sum("size").alias("taken"), F.min("offset").alias("first_offset")
    )
    return (
        salted_join(mixer.sizes, targets, ["queue"], "key")
        .join(sampled, ["key", "queue"], "left")
        .withColumn("taken", zero_if_null("taken"))
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_offset",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    tables = Tables(spark, data_dir)
    docs = tables.read("documents")
    assessment = prevent_pushdown(
        recipe.train_toxicity_model(docs, tables).assess("text")
    )
    return docs.select("doc_id", assessment.alias("verdict")).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= 0.5).cast("int").alias("predicted"),
        F.size("verdict.passages").alias("n_passages"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as `kind:start:end`, with counts and a digest of the base kinds."""
    docs = Tables(spark, data_dir).read("documents")
    kind = F.col("kind")
    detector_rank = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), kind
    )
    span = F.struct(
        "start", detector_rank, F.concat_ws(":", kind, "start", "end").alias("text")
    )

    def concat_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["text"], ",")

    counts = {f"n_{name}": F.count_if(kind == name) for name in BASE_SECRET_KINDS}
    findings = (
        find_credentials(docs)
        .groupBy("doc_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            concat_spans(F.when(kind.isin(*BASE_SECRET_KINDS), span)).alias("base"),
            concat_spans(span).alias("spans"),
        )
    )
    report = _left_join_by_doc_id(docs, findings).fillna(0, list(counts)).fillna("")
    return report.select(
        "doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from the documents, keeping the first occurrence of each."""
    docs = Tables(spark, data_dir).read("documents").select("doc_id", "text")
    return remove_repeated_spans(docs).withColumn(
        "has_repeats", F.col("removed_chars") > 0
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and count the matching benchmark items."""
    tables = Tables(spark, data_dir)
    docs = tables.read("documents")
    overlaps = find_benchmark_overlaps(docs, tables.read("benchmark")).groupBy("doc_id")
    stats = overlaps.agg(
        F.count("*").alias("n_items"), F.max("matches").alias("best_matches")
    )
    report = _left_join_by_doc_id(docs, stats).fillna(0, ["n_items", "best_matches"])
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return report.select("doc_id", contaminated, "n_items", "best_matches")


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with synthetic values."""
    docs = Tables(spark, data_dir).read("documents").select("doc_id", "text")
    return replace_personal_data(docs, recipe.get_surrogate_key(spark))


def _left_join_by_doc_id(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` to the ids in `docs` (null-safe), returning one row per input row."""
    join_condition = F.col("doc_id").eqNullSafe(F.col("found_id"))
    results = results.withColumnRenamed("doc_id", "found_id")
    return docs.select("doc_id").join(results, join_condition, "left").drop("found_id")
