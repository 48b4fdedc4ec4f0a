"""Train a toxicity model from document-level labels."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import zero_if_null
from lakeferry.llm.ragged import mix64
from lakeferry.llm.steps import map_chunks, stored, make_text_udf
from lakeferry.llm.toxicity import NullModel, TokenOdds, ToxicityModel, token_features
from lakeferry.llm.words import tokenize_alphanumeric

_FAMILY_SHINGLE_WORDS = 4
# Minimum count in toxic documents for a feature to be tested.
_MIN_TOXIC_COUNT = 3
_MIN_TOKEN_PENALTY = 0.01
_MAX_EVIDENCE = 100.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    At most `max_documents` labels are used, sampled by a hash of the id, and the model keeps the
    `max_features` most significant features. `prior_weight` is the Dirichlet prior's weight per
    feature. `min_log_odds` excludes features that are only slightly more common in toxic text,
    such as those specific to a topic or language. A passage is reported if its E-value is at most
    `significance`.
    """

    max_documents: int = 50_000
    max_features: int = 100_000
    prior_weight: float = 1.0
    min_log_odds: float = 2.0
    significance: float = 0.01


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on `docs.text` and `labels.toxic` (0 or 1), joined on `doc_id`.

    Label rows containing nulls are ignored, and conflicting labels for an id resolve to toxic.
    Duplicates and most near-duplicates of a text count once. If either class is missing, as with
    empty tables, the model scores every text 0.
    """
    examples = _select_training_examples(docs, labels, config.max_documents)
    odds = _fit_token_odds(examples, config)
    scans = stored(examples.select("toxic", odds.scan("text").alias("scan")))
    null_model = _fit_null_model(scans.where(~F.col("toxic")), config.significance)
    return ToxicityModel(odds, null_model, _find_best_threshold(scans, null_model))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labelled texts, dropping near-duplicates so their neutral words don't look toxic."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Both broadcasts have at most `max_documents` rows and avoid shuffling the texts.
    sample = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(sample, "doc_id")
    texts = stored(
        texts.withColumn("family", make_text_udf(_min_shingle_hashes, "bigint")("text"))
    )
    first_docs = texts.groupBy("family", "toxic").agg(F.min("doc_id").alias("doc_id"))
    return texts.join(
        F.broadcast(first_docs.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    shingles = tokenize_alphanumeric(texts).hashes.shingles(_FAMILY_SHINGLE_WORDS)
    min_hashes = [hashes.view(np.int64).min(initial=2**63 - 1) for hashes in shingles]
    return pa.array(min_hashes, pa.int64())


def _count_features(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Count features by class over each text's distinct words, so repetition adds no evidence."""
    words = tokenize_alphanumeric(chunk["text"])
    text_ids = words.hashes.owners()
    _, first_indices = np.unique(
        words.hashes.values + mix64(text_ids.astype(np.uint64)), return_index=True
    )
    features_by_type = [features[first_indices] for features in token_features(words)]
    is_toxic = np.tile(
        chunk["toxic"].to_numpy(zero_copy_only=False)[text_ids[first_indices]],
        len(features_by_type),
    )
    features, feature_indices = np.unique(
        np.concatenate(features_by_type), return_inverse=True
    )
    toxic_counts = np.bincount(feature_indices[is_toxic], minlength=len(features))
    clean_counts = np.bincount(feature_indices) - toxic_counts
    counts = {
        "feature": features.view(np.int64),
        "toxic": toxic_counts,
        "clean": clean_counts,
    }
    return pa.record_batch(counts).filter(pa.array(features != 0))


def _fit_token_odds(examples: DataFrame, config: TrainingConfig) -> TokenOdds:
    """Estimate log-odds under a Dirichlet prior that assumes equal frequency in both classes.

    A feature is selected if its likelihood ratio against that assumption exceeds the number of
    features tested. This multiple-testing correction lets almost none pass by chance.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    schema = "feature bigint, toxic bigint, clean bigint"
    partial_counts = map_chunks(
        examples.select("text", "toxic"), _count_features, schema
    )
    sums = [zero_if_null(F.sum(name)).alias(name) for name in ("toxic", "clean")]
    counts = stored(partial_counts.groupBy("feature").agg(*sums))
    total_toxic, total_clean, n_tested = counts.agg(
        *sums, F.count_if(toxic >= _MIN_TOXIC_COUNT)
    ).first()
    if not (total_clean and n_tested):
        return TokenOdds(np.zeros(0, np.uint64), np.zeros(0), -_MIN_TOKEN_PENALTY)

    toxic_share = total_toxic / (total_toxic + total_clean)
    prior = config.prior_weight
    log_odds = F.log(toxic / toxic_share + prior) - F.log(
        clean / (1 - toxic_share) + prior
    )

    def compute_llr_term(count: Column, expected_share: float) -> Column:
        return zero_if_null(count * F.log(count / ((toxic + clean) * expected_share)))

    log_likelihood_ratio = compute_llr_term(toxic, toxic_share) + compute_llr_term(
        clean, 1 - toxic_share
    )
    is_candidate = (toxic >= _MIN_TOXIC_COUNT) & (log_odds >= config.min_log_odds)
    selected = (
        counts.where(is_candidate & (log_likelihood_ratio >= math.log(n_tested)))
        .orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(config.max_features)
        .withColumn("log_odds", log_odds)
        .toArrow()
    )
    features, toxic_counts, clean_counts, odds = (
        column.to_numpy() for column in selected.columns
    )
    other_toxic = total_toxic - toxic_counts.sum()
    other_clean = total_clean - clean_counts.sum()
    other_score = math.log(other_toxic / toxic_share + prior) - math.log(
        other_clean / (1 - toxic_share) + prior
    )
    order = np.argsort(features.view(np.uint64))
    return TokenOdds(
        features.view(np.uint64)[order],
        odds[order],
        min(other_score, -_MIN_TOKEN_PENALTY),
    )


def _fit_null_model(clean_scans: DataFrame, significance: float) -> NullModel:
    """Fit K and λ to the segments of clean texts, smoothing toward the λ = 1 of true log-odds."""
    segments = F.col("scan.segments")
    sums = F.aggregate(segments["sum"], F.lit(0.0), lambda acc, x: acc + x).cast(
        "decimal(28,6)"
    )
    totals = (
        zero_if_null(F.sum(value))
        for value in ("scan.n_tokens", F.size(segments), sums)
    )
    n_tokens, n_segments, total_score = clean_scans.agg(*totals).first()
    return NullModel(
        (n_segments + 1) / (n_tokens + 1),
        (n_segments + 1) / (float(total_score) + 1),
        significance,
    )


def _find_best_threshold(scans: DataFrame, null_model: NullModel) -> float:
    """Return the midpoint of the threshold range that misclassifies the fewest examples."""
    evidence = null_model.evidence(F.col("scan"))
    bucket = F.round(F.least(evidence, F.lit(_MAX_EVIDENCE)), 1).alias("level")
    net_toxic_count = F.sum(F.when(F.col("toxic"), 1).otherwise(-1))
    nonempty_scans = scans.where(F.size("scan.segments") > 0)
    histogram = sorted(nonempty_scans.groupBy(bucket).agg(net_toxic_count).collect())
    if not histogram:
        return _MAX_EVIDENCE
    buckets, net_toxic_counts = map(np.array, zip(*histogram))
    edges = np.concatenate([[min(0, buckets[0] - 1)], buckets, [buckets[-1] + 1]])
    errors = np.concatenate([[0], np.cumsum(net_toxic_counts)])
    best_index = int(np.argmin(errors))
    return float(edges[best_index] + edges[best_index + 1]) / 2
